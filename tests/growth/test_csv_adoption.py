from hashlib import sha512
from pathlib import Path
from urllib.parse import urlparse

from panelmill.plans.loads import Loader
from panelmill.runtime.scratch import shared_folder
from panelmill.sources.csv_exports import (
    file_lines,
    validate_lines,
    checkpoint_validated_lines,
)
from panelmill.sources.tables import LandedTables
from tests.support import assert_rows, work_done

N_LINES, N_COLUMNS = 3000, 30
HEADERS = [sha512(bytes([i])).hexdigest() for i in range(N_COLUMNS)]


def make_csv_lines(frame):
    lines = [",".join(["country", "year", *HEADERS])] + [
        f"land {i},2017" + ",1" * N_COLUMNS for i in range(N_LINES)
    ]
    return file_lines(
        frame(
            [(1, "\n".join([*lines, "land 0,2017,2,n/a"]))],
            "file_id bigint, body string",
        )
    )


def test_imported_cells_are_shuffled_once(spark, frame, tmp_path, made_up_dir):
    loader = Loader(LandedTables(spark, made_up_dir), tmp_path)
    path = str(tmp_path / "lines")
    make_csv_lines(frame).write.option("parquet.enable.dictionary", "false").parquet(
        path
    )
    with work_done(spark) as metrics:
        snapshot = loader.adopt_lines("survey", spark.read.parquet(path))
    assert_rows(
        snapshot.panel().values().groupBy("value").count(),
        [(1.0, N_LINES * N_COLUMNS - 1), (2.0, 1)],
    )
    assert metrics["rows_shuffled"] < 1.1 * N_LINES * N_COLUMNS


def test_checkpoint_does_not_store_headers_per_line(spark, frame):
    checkpoint_dir = Path(urlparse(shared_folder(spark)).path)
    before = set(checkpoint_dir.rglob("rdd-*"))
    checkpointed = checkpoint_validated_lines(validate_lines(make_csv_lines(frame)))
    n_bytes = sum(
        f.stat().st_size
        for rdd_dir in set(checkpoint_dir.rglob("rdd-*")) - before
        for f in rdd_dir.iterdir()
    )
    assert_rows(
        checkpointed.groupBy("titles").count(),
        [(["country", "year", *HEADERS], N_LINES + 2)],
    )
    assert 0 < n_bytes < 100 * N_LINES
