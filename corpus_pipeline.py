"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Each stage consumes the output of the previous one. All but the last preserve their input
columns, so a stage can be run on its own or skipped. ``sf_dir`` is the corpus table directory.

Null and empty texts pass through the first two stages. The third keeps only one of them, because
they are near duplicates of each other and of any copies emptied by the second stage. It also
removes duplicate rows. An empty input table produces an empty result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillroll import commands
from tillroll.llm import cli, line_chunks, mixing, recipe, simhash, toxicity
from tillroll.sources.scratch import materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it flags."""
    return toxicity.drop_toxic(docs, recipe.train_toxicity_model(spark, docs, sf_dir))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus, without dropping any documents."""
    deduped_df = line_chunks.remove_repeated_chunks(docs, report_as=None)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 2), keeping the lowest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens to match the target source, language and topic proportions."""
    token_count = mixing.word_count(col("text"))
    return mixing.mix(
        docs, recipe.mixture_margins(), token_count, recipe.MIXTURE_FRACTION
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 4,096-token sequence."""
    return recipe.build_sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", remove_repeated_passages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output to Parquet."""
    return _apply(STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline and write the packed sequences with their token ids to a new directory."""
    return cli.pack(_apply(STAGES[:-1], spark, sf_dir), output)


def _apply(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = recipe.table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = commands.create_base_parser("corpus_pipeline", __doc__)
    commands.add_commands(parser, {"run": run, "write-sequences": write_sequences})
    commands.execute(parser, None, {})
