"""Extract the main text of web pages by classifying blocks with a conditional random field.

The model is trained on labelled pages. Without manual labels, they are derived from pages whose
markup identifies the article. Each page is also featurized with that markup masked, so the model
learns an article's structure and text and generalizes to pages without such markup.

Extraction is a single pass without a shuffle.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tillroll.llm import crf
from tillroll.llm import html_features as features
from tillroll.llm.frames import deterministic_sample
from tillroll.llm.html_blocks import parse_page
from tillroll.llm.tasks import map_texts, make_text_udf, text_or_empty

TRAINING_PAGES = 2000

# Prior weights, which decide the cases that the training data does not cover.
PRIOR = crf.ChainModel(
    weights={
        features.BOILERPLATE: -30.0,
        features.IN_LANDMARK: 10.0,
        features.OUTSIDE_LANDMARK: -15.0,
        features.CONTENT_NAME: 1.5,
        features.IN_CORE: 2.0,
        features.OUTSIDE_CORE: -2.0,
        features.IN_BODY: 1.5,
        features.OUTSIDE_BODY: -1.5,
        features.MENU: -25.0,
        features.MOSTLY_LINKS: -2.0,
        features.SMALL_PRINT: -2.0,
        "tag:h1": 3.0,
        "in:form": -2.0,
    },
    transitions=[[0.5, -0.5], [-0.5, 0.5]],
)

_MAX_CHAIN_BLOCKS = 128


def list_blocks(pages: DataFrame) -> DataFrame:
    """Add ``blocks``, the text of each leaf block in ``html``, for manual labelling."""

    def extract_block_texts(htmls: pa.Array) -> pa.Array:
        block_texts = [
            [block.text for block in parse_page(html).blocks]
            for html in htmls.to_pylist()
        ]
        return pa.array(block_texts, pa.list_(pa.string()))

    blocks_udf = make_text_udf(pages.sparkSession, extract_block_texts, "array<string>")
    return pages.withColumn("blocks", blocks_udf(text_or_empty("html")))


def label_by_markup(pages: DataFrame, sample_size: int = TRAINING_PAGES) -> DataFrame:
    """Return ``html`` and ``is_main`` for deterministically sampled pages with article markup."""

    def label_batch(htmls: pa.Array) -> pa.Array:
        page_features = (
            features.block_features(parse_page(html)) for html in htmls.to_pylist()
        )
        return pa.array(
            map(features.declared_labels, page_features), pa.list_(pa.bool_())
        )

    label_udf = make_text_udf(pages.sparkSession, label_batch, "array<boolean>")
    sample = deterministic_sample(pages, "page_id", sample_size).select(
        text_or_empty("html").alias("html")
    )
    return sample.withColumn("is_main", label_udf("html")).dropna()


def fit_extractor(
    labelled: DataFrame, max_chains: int = 2 * TRAINING_PAGES
) -> crf.ChainModel:
    """Train on pages with ``html`` and ``is_main``, one label per block from ``list_blocks``.

    Pages are parsed in Spark and split into chains of up to 128 blocks. Training uses at most
    ``max_chains`` chains, sampled by hash. Pages whose labels are null or do not match the block
    count are skipped. If no pages remain, the model equals the prior.
    """
    pages = labelled.select(text_or_empty("html").alias("html"), "is_main")
    chains = map_texts(
        pages, _build_chains, "features array<array<string>>, labels array<boolean>"
    )
    sampled_chains = chains.orderBy(xxhash64("features", "labels")).limit(max_chains)
    return crf.train(sampled_chains.collect(), PRIOR)


def extract_main_text(pages: DataFrame, model: crf.ChainModel) -> DataFrame:
    """Add ``text``: the blocks classified as main content, joined by single spaces.

    Character references are decoded and whitespace is collapsed. Pages are parsed in full, even if
    long or malformed. Null or empty HTML, or a page without an article, yields an empty string.
    Rows are processed independently, including duplicates, and empty input gives empty output.
    Blocks with tied label scores are excluded. An existing ``text`` column is overwritten, and all
    other columns are preserved.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, broadcast_model.value) for html in htmls.to_pylist()]
        )

    extract_udf = make_text_udf(pages.sparkSession, extract_batch, "string")
    return pages.withColumn("text", extract_udf(text_or_empty("html")))


def main_text(html: str, model: crf.ChainModel) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    labels = model.decode(features.block_features(page))
    return " ".join(
        block.text for block, is_main in zip(page.blocks, labels) if is_main
    )


def _build_chains(htmls: pa.Array, all_labels: pa.Array) -> list:
    chains, chain_labels = [], []
    for html, labels in zip(htmls.to_pylist(), all_labels.to_pylist()):
        page = parse_page(html)
        if labels is None or None in labels or len(labels) != len(page.blocks):
            continue
        for view in features.MarkupView:
            page_features = features.block_features(page, view)
            for start in range(0, len(labels), _MAX_CHAIN_BLOCKS):
                chains.append(page_features[start : start + _MAX_CHAIN_BLOCKS])
                chain_labels.append(labels[start : start + _MAX_CHAIN_BLOCKS])
    return [
        pa.array(chains, pa.list_(pa.list_(pa.string()))),
        pa.array(chain_labels, pa.list_(pa.bool_())),
    ]
