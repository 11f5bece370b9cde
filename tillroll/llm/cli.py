"""Apply one corpus operator to Parquet tables, and write its result to a new folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, octet_length

from tillroll import commands
from tillroll.llm import (
    embedding_dedup,
    fertility,
    language_model,
    line_chunks,
    main_text,
    mixing,
    packing,
    recipe,
    sharding,
    simhash,
    toxicity,
)
from tillroll.llm.nn_descent import Search
from tillroll.llm.vocabularies import get_vocabulary_path
from tillroll.sources.scratch import write_parquet


def extract(pages: DataFrame, output: str) -> DataFrame:
    """Extract each page's main text and drop its HTML."""
    model = main_text.fit_extractor(main_text.label_by_markup(pages))
    return write_parquet(main_text.extract_main_text(pages, model).drop("html"), output)


def drop_junk(docs: DataFrame, output: str, tokenizers: str | None = None) -> DataFrame:
    """Drop documents whose tokenization statistics are outliers for their language."""
    vocabularies = [
        get_vocabulary_path(name, tokenizers) for name in recipe.FERTILITY_VOCABULARIES
    ]
    return write_parquet(fertility.drop_junk(docs, vocabularies), output)


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    output: str,
    threshold: float = toxicity.THRESHOLD,
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop toxic documents."""
    model = toxicity.fit_toxicity(docs, labels)
    return write_parquet(toxicity.drop_toxic(docs, model, threshold), output)


def dedup_lines(docs: DataFrame, output: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence."""
    return write_parquet(line_chunks.remove_repeated_chunks(docs), output)


def dedup_texts(
    docs: DataFrame, output: str, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Keep one document from each near-duplicate group."""
    return write_parquet(
        simhash.drop_near_duplicates(docs, max_distance=max_distance), output
    )


def dedup_vectors(
    embeddings: DataFrame, output: str, threshold: float = Search.threshold
) -> DataFrame:
    """Assign embeddings to near-duplicate groups and flag the one to keep in each group."""
    groups = embedding_dedup.find_near_duplicate_vectors(
        embeddings, Search(threshold=threshold)
    )
    return write_parquet(groups, output)


def score(
    docs: DataFrame, output: str, training: str = "true", vocabulary: str | None = None
) -> DataFrame:
    """Train on documents matching a SQL predicate, then score all documents by log probability."""
    vocabulary = vocabulary or get_vocabulary_path(recipe.LATTICE_VOCABULARY)
    model = language_model.fit_lattice_model(docs, vocabulary, expr(training))
    return write_parquet(language_model.score_texts(docs, model), output)


def mix(
    docs: DataFrame,
    output: str,
    weights: dict | None = None,
    fraction: float = recipe.MIXTURE_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Sample a fraction of the tokens to match target mixture weights.

    Weights are JSON keyed by column, such as {"source": {"web": 1, "books": 3}, "lang": {"en": 1}}.
    By default, dominant sources and languages are downweighted.
    """
    custom_margins = {
        name: mixing.Margin(col(name), shares)
        for name, shares in (weights or {}).items()
    }
    margins = custom_margins or recipe.mixture_margins()
    token_count = mixing.word_count(col("text"))
    return write_parquet(mixing.mix(docs, margins, token_count, fraction, seed), output)


def pack(
    docs: DataFrame,
    output: str,
    vocabulary: str | None = None,
    end_id: int = recipe.END_OF_DOCUMENT,
    capacity: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize the documents and write them as packed training sequences."""
    vocabulary = vocabulary or get_vocabulary_path(recipe.PACKING_VOCABULARY)
    pieces = packing.tokenize_into_pieces(docs, vocabulary, end_id, capacity)
    return write_parquet(
        packing.assemble_sequences(packing.pack(pieces, capacity)), output
    )


def shard(
    docs: DataFrame, output: str, by: str = "lang,source", target_bytes: int = 2**30
) -> DataFrame:
    """Write equal-sized shards, clustered on the columns listed in ``by``."""
    dimensions = [col(name) for name in by.split(",")]
    sharded_docs = sharding.assign_shards(
        docs, dimensions, octet_length("text"), col("text"), target_bytes=target_bytes
    )
    sharding.write_shards(sharded_docs, output)
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(output)


_COMMANDS = [
    extract,
    drop_junk,
    drop_toxic,
    dedup_lines,
    dedup_texts,
    dedup_vectors,
    score,
    mix,
    pack,
    shard,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = commands.create_base_parser("tillroll.llm", __doc__)
    commands.add_commands(
        parser, {job.__name__.replace("_", "-"): job for job in _COMMANDS}
    )
    commands.execute(
        parser, argv, {DataFrame: lambda spark, path: spark.read.parquet(path)}
    )
