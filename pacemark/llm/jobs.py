"""Jobs that run a corpus operator on a full table in the ``source`` directory and return a report.

Reports contain checksums instead of texts and tokens, so two runs can be compared cheaply. Jobs that
write files use a scratch directory unless ``output`` is given.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    length,
    lit,
    sha1,
    sha2,
    size,
    transform,
)

from pacemark.llm import recipe
from pacemark.llm.archive import archive_pages, read_archive
from pacemark.llm.maxscore import quantize, top_k
from pacemark.llm.recipe import read
from pacemark.llm.secret_scan import SECRET_KINDS, find_secrets
from pacemark.llm.sharding import assign_shards, document_bytes
from pacemark.llm.simhash import find_simhash_groups
from pacemark.llm.subspace import find_embedding_groups
from pacemark.llm.token_files import read_token_files, write_token_files
from pacemark.llm.tokens import TOKEN_DTYPE, Encoder
from pacemark.llm.warc import header_field, sha1_base32
from pacemark.sources.files import create_scratch_folder


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = recipe.pack_documents(read(spark, source, "documents"))
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the lowest id in its near-duplicate group."""
    groups = find_simhash_groups(
        read(spark, source, "documents"),
        recipe.SHINGLE_WORDS,
        recipe.MAX_HAMMING_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_shards(spark: SparkSession, source: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding one could move any document."""
    return assign_shards(
        read(spark, source, "documents").select("doc_id", "text"), shards
    ).select(
        "doc_id",
        document_bytes().alias("size"),
        expr("crc32(binary(nvl(text, ''))) AS text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix, with its source's size and target."""
    return recipe.build_mixture(read(spark, source, "documents")).usage()


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive all pages as WARC records, read them back, and return each record's header and payload metadata."""
    output = output or create_scratch_folder(spark)
    archive_pages(read(spark, source, "pages"), output)
    return (
        read_archive(spark, output)
        .withColumn("sha1", sha1("payload"))
        .select(
            header_field("WARC-Page-ID").cast("bigint").alias("page_id"),
            length("payload").cast("bigint").alias("payload_bytes"),
            sha1_base32("sha1").alias("payload_digest"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Refers-To-Page-ID").cast("bigint").alias("refers_to"),
        )
    )


def nearest_embeddings(
    spark: SparkSession, source: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_every``."""
    vectors = quantize(read(spark, source, "embeddings"))
    return top_k(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k, skip_own=True
    )


def near_duplicate_embeddings(
    spark: SparkSession, source: str, min_cosine: float = 0.9
) -> DataFrame:
    """Return each vector's near-duplicate count, the lowest id in its group, and whether that id is its own."""
    return find_embedding_groups(read(spark, source, "embeddings"), min_cosine)


def exported_tokens(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the token ids of all documents to binary files, read them back, and summarize each document."""
    output = output or create_scratch_folder(spark)
    encoder = Encoder.load(recipe.EXPORT_TOKENIZER, recipe.EOS_TOKEN_ID)
    write_token_files(read(spark, source, "documents"), encoder, output)
    return read_token_files(spark, output).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {TOKEN_DTYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secrets: a count per kind, a digest of the pattern matches, and all ``spans``.

    A pattern's span covers the full match, so the span of an assignment starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    counts = {
        kind: size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in SECRET_KINDS
    }
    token_efficiency_count = counts.pop("random")
    return find_secrets(
        read(spark, source, "documents"), recipe.load_scanner(with_names=True)
    ).select(
        "doc_id",
        *counts.values(),
        sha2(format_spans(filter_by_kind(*counts)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        token_efficiency_count,
    )


def quality_grades(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's expected grade and probability of being clean with a model trained on ``labels``."""
    docs = read(spark, source, "documents")
    return recipe.build_quality_model(docs, source).grade(docs, recipe.CLEAN)
