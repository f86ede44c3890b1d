"""Import wide CSV files from earlier runs or other tools and use them in place of the landed data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelmill.operators.joins import append_batches
from panelmill.plans.loads import PANEL_ENTITIES, Loader
from panelmill.plans.study import Study
from panelmill.runtime.scratch import new_folder
from panelmill.runtime.threads import run_concurrently
from panelmill.settings import SUPPLY, SURVEY, Method
from panelmill.sources.csv_exports import cross_section_fields, file_lines
from panelmill.sources.tables import LandedTables
from panelmill.storage.csv_files import read_csv_lines


def cached_panel_adoption(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the cached CSV files as a study's survey and supply stages, then read back and return their cells.

    The file name prefix identifies the source, and each file is parsed with its own header. Duplicate cells keep
    the last numeric value. Invalid lines are recorded in ``quarantine/<source>``. Lines with too few fields are
    kept and recorded in ``short_lines/<source>``. Later runs in the same directory reuse both stages.
    """
    loader = Loader(
        LandedTables(spark, input_dir), output_dir or new_folder(spark, "adoption")
    )
    files = loader.tables.read("csv_exports")

    def import_source(source: str) -> DataFrame:
        stage = loader.adopt_lines(
            source, file_lines(files.where(col("file_name").startswith(source)))
        )
        return stage.panel().cells().withColumnRenamed(PANEL_ENTITIES[source], "entity")

    cells = append_batches(
        run_concurrently(
            spark, lambda: import_source(SURVEY), lambda: import_source(SUPPLY)
        )
    )
    return cells.select("source", "entity", "year", "indicator", "value")


def study_from_csv(
    spark: SparkSession,
    csv_path: str,
    input_dir: str,
    output_dir: str,
    method: Method | None = None,
) -> Study:
    """Run the full study on an existing cross-section CSV, write its outputs, and return the study.

    See `sources.csv_exports.cross_section_of` for the file format. The file is not modified. The only landed
    tables required in `input_dir` are ``wb_countries`` and ``country_shapes``.
    """
    study = Study(spark, input_dir, output_dir, method=method)
    study.loader.adopt("clean", csv_path)
    study.run()
    return study


def clean_csv_handover(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip a study's cross-section through a second study as CSV and return the re-exported data.

    Writes ``first_export``, ``second_study`` (which has no landed tables) and ``second_export`` to the output
    directory. The result has one row per country and column of ``second_export``, starting at the third column,
    with the column number, column name and value. Empty fields become null.
    """
    base_dir = output_dir or new_folder(spark, "handover")
    Study(spark, input_dir, output_dir).export_clean_csv(f"{base_dir}/first_export")
    second_study = Study(
        spark,
        input_dir=f"{base_dir}/second_study",
        output_dir=f"{base_dir}/second_study",
    )
    second_study.loader.adopt("clean", f"{base_dir}/first_export")
    second_study.export_clean_csv(f"{base_dir}/second_export")
    return cross_section_fields(read_csv_lines(spark, f"{base_dir}/second_export"))
