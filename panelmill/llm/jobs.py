"""Jobs that run each corpus operator on a full table with production settings and return compact per-row results."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    conv,
    crc32,
    floor,
    get,
    length,
    lit,
    lpad,
    md5,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha1,
    sha2,
    size,
    substring_index,
    transform,
    translate,
    try_add,
    try_multiply,
    try_subtract,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from panelmill.functions.expressions import typed_literal
from panelmill.llm.decontamination import find_contamination
from panelmill.llm.divergence import audit_sources
from panelmill.llm.kernels.insults import ToxicityModel
from panelmill.llm.kernels.minhash import SimilarityConfig
from panelmill.llm.language import identify_language, train_language_model
from panelmill.llm.layouts import generate_labelled_pages
from panelmill.llm.main_text import extract_main_text, train_extractor
from panelmill.llm.mixing import compute_balanced_quotas, schedule_sources
from panelmill.llm.near_duplicates import find_near_duplicates
from panelmill.llm.personal_data import find_personal_data
from panelmill.llm.quality import SIGNALS, apply_quality_rules
from panelmill.llm.sharding import assign_shards, build_group_links
from panelmill.llm.tables import read_table
from panelmill.llm.token_files import (
    read_token_files,
    resolve_tokenizer_path,
    write_token_files,
)
from panelmill.llm.toxicity import score_toxicity, train_toxicity
from panelmill.llm.warc import PAGE_ID, REFERS_TO_PAGE_ID, read_warc, write_warc
from panelmill.llm.whitening import covariance, fit_whitening, is_valid_vector, whiten
from panelmill.runtime.scratch import new_folder, pin

N_SHARDS = 24
RECORD_OVERHEAD = 8
TOKENIZER, END_ID = "byte_bpe_50k.json", 2
QUANTISATION_STEPS, N_COMPONENTS = 256, 4
BASE_KINDS = ("email", "ip", "card", "phone")


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _base32_sha1(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest, converting every 10 hex digits to 8 Base32 digits."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def stored_size_bytes() -> Column:
    """Return a document's size in a shard, in bytes, including record overhead."""
    return zeroifnull(octet_length("text")).cast("long") + RECORD_OVERHEAD


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> ToxicityModel:
    """Train the toxicity model on the labels of an 80% split of the documents."""
    return train_toxicity(
        docs, read_table(spark, input_dir, "labels").where(_fold_id(5) != 0)
    )


def warc_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and summarize each record.

    For response records, the size and digest are computed from the payload. For revisit records, they come from the
    headers and describe the original response, whose page id is in ``refers_to``.
    """
    warc_dir = output_dir or new_folder(spark, "warc")
    write_warc(read_table(spark, input_dir, "pages"), warc_dir)
    is_response = col("record_type") == "response"
    headers = col("headers")
    declared_size = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return read_warc(spark, warc_dir).select(
        headers[PAGE_ID.lower()].cast("long").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        when(is_response, _base32_sha1(col("payload")))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        headers[REFERS_TO_PAGE_ID.lower()].cast("long").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score and classify each document for toxicity. ``held_out`` flags the 20% whose labels weren't trained on."""
    docs = read_table(spark, input_dir, "documents")
    scored = score_toxicity(docs, build_toxicity_model(spark, docs, input_dir))
    return scored.select(
        "doc_id", (_fold_id(5) == 0).alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (at least 85% five-word shingle overlap) and ``kept`` flag."""
    groups = find_near_duplicates(
        read_table(spark, input_dir, "documents"), SimilarityConfig(threshold=0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report all PII ``spans`` per document, plus counts and a digest of its email, IP, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_personal_data(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back and return each document's offset, token count and checksum."""
    token_dir = output_dir or new_folder(spark, "tokens")
    write_token_files(
        read_table(spark, input_dir, "documents"),
        token_dir,
        resolve_tokenizer_path(TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality signals, per-source boilerplate removal counts and ``kept`` flag."""
    results = apply_quality_rules(read_table(spark, input_dir, "documents"))
    return results.select(
        "doc_id",
        *SIGNALS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )


def mixing_schedule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's position in a stream of 80% of the corpus that balances sources as evenly as possible."""
    docs = read_table(spark, input_dir, "documents")
    return schedule_sources(docs, compute_balanced_quotas(docs)).select(
        "doc_id",
        "source",
        "target_weight",
        "block",
        "release",
        "deadline",
        "slot",
        "selected",
        "position",
    )


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the closest matching item."""
    results = find_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return results.select(
        "doc_id", "contaminated", "n_items", "closest_item", "n_passages", "edits"
    )


def shard_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by bytes, co-locating identical texts where they fit.

    Null and empty texts are treated as identical.
    """
    content = coalesce("text", lit("")).cast("binary")
    docs = read_table(spark, input_dir, "documents")
    doc_sizes = docs.select(
        "doc_id", stored_size_bytes().alias("size"), crc32(content).alias("text_crc32")
    )
    links = build_group_links(docs, array(unhex(md5(content))))
    return assign_shards(doc_sizes, links, N_SHARDS, weight="size").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` flags the third of the documents excluded from training."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _fold_id(3) == 1
    predicted = identify_language(docs, train_language_model(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's main text, one line per block, removing menus, ads, comments and other boilerplate."""
    extracted = extract_main_text(
        read_table(spark, input_dir, "pages"),
        train_extractor(generate_labelled_pages(spark)),
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def whitened_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each valid embedding's ``whitened`` coordinates on up to four leading principal components.

    Values are floored to multiples of 1/256, and the model is fitted on the ``n`` deduplicated vectors. ``deviation``
    is exactly n^2 times the squared distance from their mean, or null on 64-bit overflow. ``explained`` is the
    component's explained variance ratio, and ``identity_error`` is the maximum absolute difference between the output
    covariance and the identity matrix.
    """
    quantized = transform(
        "embedding", lambda value: floor(value.cast("double") * QUANTISATION_STEPS)
    )
    vectors = (
        read_table(spark, input_dir, "embeddings")
        .where(is_valid_vector("embedding"))
        .select("vec_id", quantized.alias("x"))
    )
    model = fit_whitening(pin(vectors.select("x").distinct()), "x")

    def add_square(total: Column, difference: Column) -> Column:
        return try_add(total, try_multiply(difference, difference))

    n = lit(model.n_rows).cast("long")
    sums = typed_literal(list(model.sums), "array<bigint>")
    differences = zip_with(
        "x", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    with_deviation = vectors.withColumn(
        "deviation", aggregate(differences, lit(0).cast("long"), add_square)
    )
    projected = whiten(with_deviation, model, N_COMPONENTS, vector_column="x").where(
        "whitened IS NOT NULL"
    )
    projected = pin(projected.withColumn("x", unhex(md5(col("x").cast("string")))))
    output_covariance = covariance(
        pin(projected.groupBy("x").agg(F.min("whitened").alias("whitened"))), "whitened"
    )
    variance_ratios = typed_literal(
        (model.variances / model.total_variance)[:N_COMPONENTS].tolist(),
        "array<double>",
    )
    return projected.select("*", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(variance_ratios, "pos").alias("explained"),
        lit(
            float(
                abs(output_covariance - np.eye(len(output_covariance))).max(initial=0)
            )
        ).alias("identity_error"),
    )


def source_divergence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the pairwise source distances and each source's 50 most distinctive terms, per language."""
    return audit_sources(read_table(spark, input_dir, "documents"))
