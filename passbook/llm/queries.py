"""Queries that run each corpus operator on a full table and reduce the results to digests for cheap comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from passbook.llm import (
    byte_bpe,
    chat_format,
    decontamination,
    jaccard_join,
    line_dedup,
    secret_scan,
    substring_dedup,
    threshold_search,
    toxicity,
    warc,
)
from passbook.llm.columns import join_document_results
from passbook.llm.subword_model import SubwordModel
from passbook.operators.joins import broadcast_if_small
from passbook.sources.scratch import scratch_folder
from passbook.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without enforcing a schema, since corpora have their own metadata columns."""
    return spark.read.parquet(table_path(data_dir, name))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~toxicity.is_held_out()
    )
    return toxicity.learn_toxicity(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of 50+ words that exactly or nearly duplicate one in an earlier document, with their source."""
    return substring_dedup.find_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("text_key")


def best_embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return threshold_search.find_top_k_matches(
        vectors.filter("vec_id % 50 = 0"), vectors
    )


BEST_EMBEDDING_MATCHES_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM usable AS query JOIN usable AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, then hash the turns and masked text parsed back from the output.

    Single-section conversations are hashed in the partition where they were formatted. A digest needs the full text
    in one row, so this check, unlike formatting, has to collect the sections of longer conversations.
    """
    template = chat_format.ChatTemplate()
    turns = conversations.select(
        "conv_id", "turn", "role", chat_format.text_parts("text").alias("parts")
    )
    sections = chat_format.format_conversations(
        turns, chat_format.PartVisitor(template)
    )
    long_ids = (
        turns.filter(~chat_format.section_of_turn().eqNullSafe(0))
        .selectExpr("conv_id AS long_id")
        .distinct()
    )
    long_flags = broadcast_if_small(long_ids.withColumn("is_long", lit(True)))
    sections = sections.join(long_flags, expr("conv_id <=> long_id"), "left")
    sections = sections.withColumn("turns", template.read_turns(col("formatted")))
    transcript = expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    )
    masked = template.read_masked(col("formatted"), col("loss_spans"))
    section_struct = struct(
        isnull("section"),
        "section",
        transcript.alias("transcript"),
        masked.alias("masked"),
    )
    aggregated = sections.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.max(when(isnull("is_long"), _chat_digest(transcript, masked))).alias(
            "digest"
        ),
        sort_array(collect_list(when(col("is_long"), section_struct))).alias("pieces"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    combined_digest = _chat_digest(
        array_join("pieces.transcript", ""), array_join("pieces.masked", "")
    )
    aggregated = aggregated.withColumn("digest", coalesce("digest", combined_digest))
    return aggregated.select("conv_id", "n_turns", "digest.*", "formatted_chars")


def _chat_digest(transcript: Column, masked: Column) -> Column:
    return struct(
        sha2(transcript, 256).alias("turns_sha256"),
        length(masked).cast("bigint").alias("loss_chars"),
        sha2(masked, 256).alias("loss_sha256"),
    )


def with_token_digests(tokenized: DataFrame) -> DataFrame:
    """Replace the decoded bytes from :func:`passbook.llm.byte_bpe.encode_and_decode` with a token count and digests."""
    return tokenized.selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "packed_ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    tokenized = byte_bpe.encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), byte_bpe.BpeModel.from_file()
    )
    return with_token_digests(tokenized).drop("packed_ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read back and return each page's record."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(
        pages.select("page_id", "url", col("html").alias("payload")), archive_dir
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, with_payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out of training."""
    scored = toxicity.score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its deduplicated text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2(
        line_dedup.apply_keep_bitmap(col("document.text"), col("keep")), 256
    ).alias("kept_sha256")
    return join_document_results(
        documents, line_dedup.build_keep_bitmaps(documents)
    ).select("document.doc_id", "n_lines", "n_dropped", digest)


_LOWER_CASED = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DEDUPLICATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_LOWER_CASED.format("line")}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_join.group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASED.format("text")}, '[^ \t-\r]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM pairs JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS one FROM texts
    UNION
    SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n_shingles, min(one) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.measure_contamination(*tables).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the pattern matches, and all detected spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_matches = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.RANDOM
    )
    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *[count_secrets(rule.kind) for rule in secret_scan.RULES],
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(secret_scan.RANDOM),
    )
