"""Corpus processing settings shared by the built-in queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillroll.llm import mixing, packing, toxicity
from tillroll.llm.vocabularies import get_vocabulary_path
from tillroll.sources import files

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
LATTICE_VOCABULARY = "piece_bpe_32k.model"
FERTILITY_VOCABULARIES = ["piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"]

SHARDS = 24
# Storage overhead per document, in addition to its text.
RECORD_BYTES = 8

MIXTURE_FRACTION = 0.5

# Keywords used to infer a document's topic, since the tables have no topic column.
TOPIC_KEYWORDS = {
    "legal": ["license", "copyright", "rights reserved"],
    "technical": ["password", "token", "key", "://"],
    "contact": ["@"],
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def assign_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC-32 of ``doc_id`` as a string, so any tool can reproduce it."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def is_toxicity_holdout() -> Column:
    """Flag the one-third of documents whose labels are held out for model evaluation."""
    return assign_fold(3).eqNullSafe(1)


def is_language_model_holdout() -> Column:
    """Flag the one-seventh of documents held out from language model training."""
    return assign_fold(7).eqNullSafe(2)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` using the folder's labels, excluding the holdout set."""
    train_labels = table(spark, folder, "labels").filter(~is_toxicity_holdout())
    return toxicity.fit_toxicity(docs, train_labels)


def mixture_margins() -> dict[str, mixing.Margin]:
    """Return margins that keep the topic mix and downweight dominant sources and languages.

    Sources are downweighted more strongly than languages.
    """
    topic = mixing.keyword_topic(col("text"), TOPIC_KEYWORDS, "general")
    return {
        "topic": mixing.Margin(topic),
        "lang": mixing.Margin(col("lang"), exponent=0.7),
        "source": mixing.Margin(col("source"), exponent=0.5),
    }


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's packed position, with a checksum replacing its token ids."""
    vocab_path = get_vocabulary_path(PACKING_VOCABULARY)
    pieces = packing.tokenize_into_pieces(docs, vocab_path, END_OF_DOCUMENT)
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
