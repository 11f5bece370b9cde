"""Queries that apply each corpus operator to a full table in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    log,
    lower,
    lpad,
    octet_length,
    size,
    when,
    xxhash64,
)

from tillroll.llm import (
    embedding_dedup,
    fertility,
    language_model,
    line_chunks,
    main_text,
    mixing,
    recipe,
    sharding,
    simhash,
    toxicity,
)
from tillroll.llm.recipe import table
from tillroll.llm.vocabularies import get_vocabulary_path
from tillroll.sources.scratch import materialize


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and flagged passages."""
    docs = table(spark, folder, "documents")
    return toxicity.score_toxicity(
        docs, recipe.train_toxicity_model(spark, docs, folder)
    ).select(
        "doc_id",
        recipe.is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def raked_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it is sampled."""
    margins = recipe.mixture_margins()
    doc_metadata = table(spark, folder, "documents").select(
        "doc_id",
        *(margin.category.alias(name) for name, margin in margins.items()),
        mixing.word_count(col("text")).alias("n_tokens"),
        when(col("doc_id").isNull(), col("text")).alias("text"),
    )
    doc_metadata = materialize(doc_metadata, "documents")
    margins = {name: margin.on(col(name)) for name, margin in margins.items()}
    cells = mixing.rake(doc_metadata, margins, col("n_tokens"), recipe.MIXTURE_FRACTION)
    return mixing.flag_sampled_rows(doc_metadata, margins, cells).drop("text")


def fertility_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word statistics, tokenizer fertility and filter result."""
    vocab_paths = [get_vocabulary_path(name) for name in recipe.FERTILITY_VOCABULARIES]
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    metrics = materialize(
        fertility.measure_texts(docs, vocab_paths).drop("text"), "fertility"
    )
    bands = materialize(fertility.fit_bands(metrics), "bands")
    metric_names = fertility.measure_names(vocab_paths)
    return fertility.apply_bands(metrics, bands).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "script",
        "out_of_band",
        *(
            col("fertility")[name].alias(name.replace(".", "_"))
            for name in metric_names
        ),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches (cosine similarity >= 0.95), group and representative flag."""
    return embedding_dedup.find_near_duplicate_vectors(
        table(spark, folder, "embeddings")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of 4,096 tokens."""
    return recipe.build_sequence_layout(table(spark, folder, "documents"))


def lattice_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the subword and word-count models."""
    docs = table(spark, folder, "documents")
    is_holdout = recipe.is_language_model_holdout()
    vocab_path = get_vocabulary_path(recipe.LATTICE_VOCABULARY)
    scores = language_model.score_texts(
        docs, language_model.fit_lattice_model(docs, vocab_path, ~is_holdout)
    )
    return scores.select("doc_id", is_holdout.alias("held_out"), *scores.columns[1:])


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def kd_tree_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards of equal byte size, split by language, source and length."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_metadata = table(spark, folder, "documents").select(
        "doc_id",
        "lang",
        "source",
        (octet_length(text_bytes).cast("long") + recipe.RECORD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    sharded_docs = sharding.assign_shards(
        materialize(doc_metadata, "documents"),
        dimensions=[col("lang"), col("source"), log("size")],
        size=col("size"),
        group=col("text_hash"),
        shards=recipe.SHARDS,
    )
    return sharded_docs.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, notices and comments."""
    pages = table(spark, folder, "pages")
    model = main_text.fit_extractor(main_text.label_by_markup(pages))
    return main_text.extract_main_text(pages, model).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the line chunks that already occur earlier in the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_chunks.remove_repeated_chunks(docs).withColumn(
        "n_removed_lines", size("removed_lines").cast("long")
    )
