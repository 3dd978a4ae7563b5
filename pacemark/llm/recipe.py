"""Production settings for the corpus operators, shared by the reports and the corpus pipeline."""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from pacemark.llm.mixing import Mixture, Weights
from pacemark.llm.packing import pack
from pacemark.llm.quality import QualityModel, train_quality_model
from pacemark.llm.secret_scan import Scanner
from pacemark.llm.tokens import Encoder

# File names relative to TOKENIZER_DIR.
PACKING_TOKENIZER = "byte_bpe_50k.json"
EXPORT_TOKENIZER = "word_bpe_49k.json"
SECRET_SCAN_RANKS_FILE = "byte_bpe_50k.tiktoken"

EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 2048

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

# Assigned round-robin to the sorted sources.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2

JUNK, TOXIC, CLEAN = range(3)


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to a grade: junk, well written but toxic, or clean. Null if unknown."""
    toxicity_grade = f"CASE toxic WHEN 1 THEN {TOXIC} WHEN 0 THEN {CLEAN} END"
    return labels.selectExpr(
        "doc_id",
        f"CASE quality WHEN 0 THEN {JUNK} WHEN 1 THEN {toxicity_grade} END AS grade",
    )


def build_quality_model(docs: DataFrame, source: str) -> QualityModel:
    return train_quality_model(
        docs, labels_to_grades(read(docs.sparkSession, source, "labels"))
    )


def load_scanner(with_names: bool = False) -> Scanner:
    return Scanner.load(SECRET_SCAN_RANKS_FILE, with_names=with_names)


def build_mixture(docs: DataFrame) -> Mixture:
    def assign_weights(sources: list[str | None]) -> Weights:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return Mixture(docs, assign_weights, MIX_SCALE, MAX_EPOCHS)


def pack_documents(docs: DataFrame) -> DataFrame:
    return pack(docs, Encoder.load(PACKING_TOKENIZER, EOS_TOKEN_ID), SEQUENCE_TOKENS)
