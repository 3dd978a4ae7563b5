"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the input table directory.
All but the last return the ``documents`` schema. See each operator for how it handles null ids,
duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from pacemark.llm import recipe
from pacemark.llm.secret_scan import redact_secrets
from pacemark.llm.simhash import drop_near_duplicates
from pacemark.sources.files import stash


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least a 50% probability of being clean. Null and blank texts are dropped."""
    return recipe.build_quality_model(docs, sf_dir).select(docs, recipe.CLEAN)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. All rows are kept, and null text stays null."""
    return _with_char_count(redact_secrets(docs, recipe.load_scanner()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled occurrence of a document, with its id and sampled words. Blank texts are dropped."""
    return _with_char_count(recipe.build_mixture(docs).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into training sequences and return the chunks with their token ids. Null text counts as empty."""
    return recipe.pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", select_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = recipe.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))
