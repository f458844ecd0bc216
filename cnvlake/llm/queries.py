"""Queries that run each corpus operator with its production settings on the tables in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvlake.llm import (
    boilerplate,
    credentials,
    jaccard,
    neighbours,
    packing,
    passages,
    pieces,
    quality,
    simhash,
    token_counts,
    top_k,
)
from cnvlake.llm.classifier import Classifier, fit_classifier
from cnvlake.llm.vocabulary import get_tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

FLAWS = {"low_quality": "quality = 0", "toxic": "toxic = 1"}
# Documents have no URL, so use the source as the host and the language as the path.
HOST, PATH = "source", "lang"

IS_QUERY = "vec_id % 20 = 0"
NEIGHBOURS = 20
QUANTIZATION_SCALE = 64


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using five-word shingles and a 0.8 threshold."""
    return jaccard.jaccard_join(read(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that duplicate an earlier document, with up to 20% of their words edited."""
    return passages.find_passages(read(spark, data_dir, "documents"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    encoded = pieces.round_trip(
        read(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "is_lossless", "decoded"
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, find the 20 others with the highest inner product after quantization."""
    vectors = top_k.quantize_embeddings(
        read(spark, data_dir, "embeddings"), QUANTIZATION_SCALE
    )
    return top_k.exact_top_k(vectors.where(IS_QUERY), vectors, NEIGHBOURS)


HIGHEST_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, min([floor({QUANTIZATION_SCALE} * x::DOUBLE) FOR x IN embedding]) AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
    GROUP BY vec_id
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.components, other.components)::BIGINT AS score
    FROM (FROM vectors WHERE {IS_QUERY}) AS query JOIN vectors AS other ON other.vec_id <> query.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= {NEIGHBOURS}
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, find its 20 approximate nearest neighbours using hash tables."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors.where(IS_QUERY), vectors, NEIGHBOURS)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's low-quality and toxicity probabilities, and whether to keep it."""
    docs = read(spark, data_dir, "documents")
    return quality.score_documents(
        docs, labelled_classifier(docs, data_dir), HOST, PATH
    )


def labelled_classifier(docs: DataFrame, data_dir: str) -> Classifier:
    return fit_classifier(docs, read(docs.sparkSession, data_dir, "labels"), FLAWS)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's high-confidence findings, and all spans as `kind:start:end`."""

    def format_spans(spans):
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds):
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    strong_spans = filter_by_kind(*credentials.STRONG_KINDS)
    return credentials.scan_secrets(
        read(spark, data_dir, "documents"), with_labels=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in credentials.STRONG_KINDS
        ),
        F.sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size(strong_spans)).cast("bigint").alias("n_linked"),
    )


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens by paragraph."""
    return token_counts.count_tokens(
        read(spark, data_dir, "documents"), get_tokenizer_path(COUNTING_VOCABULARY)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from every document."""
    return boilerplate.strip_boilerplate(read(spark, data_dir, "documents"))


TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT doc, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split)
), boilerplate AS (
    SELECT content FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
    GROUP BY content HAVING count(*) >= {boilerplate.MIN_SITES}
), kept AS (
    SELECT doc, string_agg(line, chr(10) ORDER BY number) AS text, count(*) AS n_kept
    FROM lines ANTI JOIN boilerplate USING (content) GROUP BY doc
)
SELECT doc_id, CASE WHEN lines IS NOT NULL THEN coalesce(text, '') END AS text,
       coalesce(len(lines), 0) AS n_lines, coalesce(len(lines), 0) - coalesce(n_kept, 0) AS n_removed
FROM split LEFT JOIN kept USING (doc)
"""


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within packed training sequences of 4,096 tokens."""
    return packing_layout(read(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the packed chunks of `docs`, reducing token ids to a checksum first to avoid shuffling them."""
    packed = packing.pack_documents(
        docs,
        get_tokenizer_path(PACKING_VOCABULARY),
        END_OF_DOCUMENT,
        reduce_ids=F.crc32,
    )
    return packed.withColumnRenamed("ids", "ids_crc32")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and cluster, linking fingerprints within Hamming distance 4."""
    components = simhash.simhash_components(read(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
