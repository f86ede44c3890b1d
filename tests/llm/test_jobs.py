"""Test the jobs and pipeline against plain Python references on sample, edge-case and empty tables."""

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from html import unescape
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from panelmill.llm import jobs, jobs_sql
from panelmill.llm.tables import SCHEMAS, read_table
from panelmill.runtime.frames import local_frame
from panelmill.storage.tables import StoredTable
from tests.llm.conftest import EXTRA_COLUMNS
from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_rows
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_near_duplicates import all_pairs_groups
from tests.llm.test_personal_data import reference_pii_spans
from tests.llm.test_quality import reference_signals
from tests.llm.test_sharding import assert_contiguous_slots
from tests.llm.test_token_files import needs_tokenizers, reference_token_ids
from tests.llm.test_toxicity import reference_scores
from tests.llm.test_whitening import reference_whitened_embeddings
from tests.support import assert_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd", "empty"])
def sample(request, spark, tmp_path_factory):
    if request.param == "empty":
        sample_dir = tmp_path_factory.mktemp("empty")
        for name, schema in SCHEMAS.items():
            local_frame(spark, [], schema).write.parquet(
                str(sample_dir / f"{name}.parquet")
            )
        return sample_dir
    sample_dir = request.getfixturevalue("data_dir") / request.param
    if not sample_dir.exists():
        pytest.skip(f"{sample_dir} is missing")
    return sample_dir


def read_rows(sample_dir, table: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(sample_dir / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(sample) -> list[tuple]:
    return read_rows(sample, "documents", "doc_id", "text")


def test_warc_round_trip(spark, sample):
    expected, first_ids = [], {}
    for page_id, html in read_rows(sample, "pages", "page_id", "html"):
        payload = (html or "").encode()
        first_id = first_ids.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    assert_rows(jobs.warc_round_trip(spark, sample), expected)


def test_toxicity_scores(spark, sample, texts):
    labels = dict(read_rows(sample, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[0, 1] + confusion[1, 0] <= 0.05 * confusion.total()
        and confusion[1, 1] >= 4 * confusion[1, 0]
    )
    model = jobs.build_toxicity_model(
        spark, read_table(spark, sample, "documents"), sample
    )
    sampled_texts = dict(texts[::25])
    scores = [(row.doc_id, row.score) for row in rows if row.doc_id in sampled_texts]
    assert_rows(
        scores,
        zip(sampled_texts, reference_scores(model, list(sampled_texts.values()))),
        tolerance=1e-4,
    )
    assert len(rows) == len(texts)


def test_near_duplicate_groups(spark, sample, texts):
    assert_rows(jobs.near_duplicate_groups(spark, sample), all_pairs_groups(texts, 85))


def test_personal_data_report(spark, sample, texts):
    expected = []
    for doc_id, text in texts:
        spans = reference_pii_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(span[0] for span in spans)
        expected.append(
            (
                doc_id,
                *map(counts.__getitem__, jobs.BASE_KINDS),
                hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    assert_rows(jobs.personal_data_report(spark, sample).drop("spans"), expected)


@needs_tokenizers
def test_token_round_trip(spark, sample, texts):
    token_ids = reference_token_ids(
        "byte_bpe_50k.json", [text or "" for _, text in texts]
    )
    encoded = [np.array([*ids, 2], "<u4") for ids in token_ids]
    docs_with_offsets = zip(texts, accumulate(map(len, encoded), initial=0), encoded)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, _), offset, ids in docs_with_offsets
    ]
    assert_rows(jobs.token_round_trip(spark, sample), expected)


def test_quality_report(spark, sample, texts):
    rows = sorted(jobs.quality_report(spark, sample).collect())
    assert [row[:6] for row in rows] == [
        (doc_id, *reference_signals(text or "")) for doc_id, text in texts
    ]
    assert all(
        row.base_failed == (row.n_words < 10 or 5 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert all(row.kept == (not row.base_failed and not row.depleted) for row in rows)


def test_mixing_schedule(spark, sample, texts):
    rows = jobs.mixing_schedule(spark, sample).collect()
    source_counts = Counter()
    weights = {row.source: row.target_weight for row in rows}
    for step, row in enumerate(
        sorted((row for row in rows if row.selected), key=lambda row: row.position), 1
    ):
        source_counts[row.source] += 1
        assert all(
            abs(source_counts[source] - weight * step) < 1
            for source, weight in weights.items()
        )
    assert len(rows) == len(texts) and 5 * source_counts.total() == 4 * len(texts)


def test_contamination_report(spark, sample, texts):
    items = read_rows(sample, "benchmark", "item_id", "text")
    assert_rows(
        jobs.contamination_report(spark, sample),
        brute_force_contamination(texts, items),
    )


def test_shard_assignment(spark, sample, texts):
    rows = sorted(jobs.shard_assignment(spark, sample).collect())
    shard_sizes = Counter()
    shards_by_content = defaultdict(set)
    contents = {doc_id: (text or "").encode() for doc_id, text in texts}
    assert [row[:3] for row in rows] == [
        (n, len(content) + 8, zlib.crc32(content)) for n, content in contents.items()
    ]
    for row in rows:
        shard_sizes[row.shard] += row.size
        shards_by_content[contents[row.doc_id]].add(row.shard)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 24)
        <= max([0, *(row.size for row in rows)])
        for shard in range(24)
    )
    assert all(len(shards) == 1 for shards in shards_by_content.values())
    assert_contiguous_slots(rows)


def test_language_predictions(spark, sample):
    labels = dict(read_rows(sample, "documents", "doc_id", "lang"))
    rows = jobs.language_predictions(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    ids_with_letters = {
        n
        for n, text in read_rows(sample, "documents", "doc_id", "text")
        if any(map(str.isalpha, text or ""))
    }
    assert (
        len(rows) == len(labels)
        and {row.doc_id for row in rows if row.lang_pred != "und"} == ids_with_letters
    )
    held_out_rows = [
        row
        for row in rows
        if row.held_out and labels[row.doc_id] and row.doc_id in ids_with_letters
    ]
    assert sum(
        row.lang_pred == labels[row.doc_id] for row in held_out_rows
    ) >= 0.95 * len(held_out_rows)


def test_page_main_texts(spark, sample):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", html.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = [
        (*ids, extract_article_text(html or ""))
        for *ids, html in read_rows(sample, "pages", "page_id", "url", "html")
    ]
    assert_rows(
        jobs.page_main_texts(spark, sample), [(*page, len(page[-1])) for page in pages]
    )


def test_whitened_embeddings(spark, sample):
    expected = reference_whitened_embeddings(
        read_rows(sample, "embeddings", "vec_id", "embedding")
    )
    assert_rows(
        jobs.whitened_embeddings(spark, sample), [(*row, 0.0) for row in expected]
    )


def test_source_divergence(spark, sample):
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(sample / "documents.parquet"))
        assert_rows(
            jobs.source_divergence(spark, sample),
            connection.sql(jobs_sql.SOURCE_DIVERGENCE_SQL).fetchall(),
        )


def test_each_pipeline_stage_consumes_previous_stage_output(spark, data_dir, tmp_path):
    sample = data_dir / "sf0.01"
    sharded = corpus_pipeline.run(spark, sample, tmp_path).collect()
    tables = [
        StoredTable(spark, tmp_path / name).read()
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:4]
    ]
    assert all(
        table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for table in tables
    )
    non_toxic, deduplicated, decontaminated, mixed = (
        dict(table.select("doc_id", "text").collect()) for table in tables
    )

    outcomes = Counter(
        (toxic, doc_id in non_toxic)
        for doc_id, toxic in read_rows(sample, "labels", "doc_id", "toxic")
    )
    assert (
        outcomes[1, False] > 5 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )
    assert deduplicated.keys() == {
        row[0] for row in all_pairs_groups(list(non_toxic.items()), 80) if row[3]
    }
    items = [text for (text,) in read_rows(sample, "benchmark", "text")]
    assert decontaminated.items() < deduplicated.items() and not any(
        item in text for item in items for text in decontaminated.values()
    )
    assert mixed.items() < decontaminated.items() and sorted(
        row.doc_id for row in sharded
    ) == sorted(mixed)
    assert len(mixed) == -(-4 * len(decontaminated) // 5)
    assert_contiguous_slots(sharded)
    assert len(list(tmp_path.glob("sharding/data/*/shard=*"))) == 24


# The insult is fictitious. The first row is its training example; the second appends it to a very long text.
TOXIC_ROWS = [
    (50, "Blorkmuz.", "en", "a"),
    (None, f"{edge_case_rows()[8][1]} Blork muz", None, None),
]


@pytest.mark.parametrize(
    ("rows", "counts"),
    [(edge_case_rows() + TOXIC_ROWS, [10, 9, 8, 7, 7]), ([], [0] * 5)],
    ids=["odd", "empty"],
)
def test_pipeline_stages_handle_edge_case_rows_and_extra_columns(
    spark, frame, tmp_path, rows, counts
):
    side_tables = {
        "labels": [(1, None, 1), (4, 1, 0), (None, 1, None), (50, 0, 1)],
        "benchmark": [(1, None), (1, edge_case_rows()[5][1])],
    }
    for name, table_rows in side_tables.items():
        frame(table_rows, SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    colliding_columns = (*EXTRA_COLUMNS, "score", "position", "shard", "slot")
    docs = frame(rows, DOCUMENT_SCHEMA).withColumns(
        {name: lit("extra") for name in colliding_columns}
    )
    input_columns = docs.columns
    for (name, stage), expected_count in zip(
        corpus_pipeline.PIPELINE_STAGES, counts, strict=True
    ):
        docs = StoredTable(spark, tmp_path / name).write(
            stage(spark, docs, str(tmp_path))
        )
        assert docs.columns == input_columns and (
            dict(docs.dtypes)["shard"] == "int"
        ) == (name == "sharding")
        assert (
            docs.where(
                "score = 'extra' AND position = 'extra' AND key = 'extra'"
            ).count()
            == expected_count
        )
    assert_contiguous_slots(docs.collect())
