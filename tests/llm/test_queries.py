"""Tests for the built-in queries against the provided datasets."""

import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.llm.test_fertility import plain_counts
from tests.llm.test_simhash import fingerprint
from tillroll.llm import queries
from tillroll.llm.vocabularies import get_vocabulary_path


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def docs(folder):
    tables = (
        pd.read_parquet(folder / f"{name}.parquet") for name in ("documents", "labels")
    )
    return pd.merge(*tables, how="left").set_index("doc_id").sort_index()


@pytest.fixture(scope="module")
def answers(request, spark, folder):
    """Run the selected tests' queries concurrently, as serial execution would leave cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(3) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: query_fn(spark, str(folder)).toPandas(), query
            )
            for query in (item.callspec.params["answer"] for item in selected_tests)
        }


@pytest.fixture
def answer(request, answers):
    result_pdf = answers[request.param].result()
    return result_pdf.set_index(result_pdf.columns[0]).sort_index()


def of(query):
    return pytest.mark.parametrize("answer", [query], indirect=True)


def in_fold(docs, fold, num_folds):
    return [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in docs.index
    ]


@of(queries.toxicity_scores)
def test_held_out_toxicity_has_high_recall_and_low_false_positive_rate(answer, docs):
    assert answer.held_out.tolist() == in_fold(docs, 1, 3)
    assert (answer.predicted == (answer.score >= 0.7)).all()
    rejection_rate = answer.predicted[answer.held_out].groupby(docs.toxic).mean()
    assert rejection_rate[0] < 0.02 and rejection_rate[1] > 0.7


@of(queries.raked_mixture)
def test_expected_tokens_match_temperature_scaled_margins(answer):
    expected_tokens = answer.n_tokens * answer.probability
    for margin, exponent in [("source", 0.5), ("lang", 0.7), ("topic", 1)]:
        weights = answer.n_tokens.groupby(answer[margin]).sum() ** exponent
        targets = weights / weights.sum() * answer.n_tokens.sum() / 2
        assert expected_tokens.groupby(answer[margin]).sum().tolist() == pytest.approx(
            targets.tolist(), rel=2e-3
        )


@of(queries.fertility_verdicts)
def test_fertility_filter_keeps_high_quality_and_drops_low_quality_documents(
    answer, docs
):
    assert list(answer.iloc[:, :6].itertuples(index=False)) == list(
        map(plain_counts, docs.text)
    )
    keep_rate = answer.kept[~answer.base_failed].groupby(docs.quality).mean()
    assert (
        keep_rate[0] < 0.1
        and keep_rate[1] > 0.99
        and not answer.kept[answer.base_failed].any()
    )


@of(queries.embedding_duplicates)
def test_embedding_dedup_covers_all_vectors_and_keeps_one_per_component(answer, folder):
    assert answer.index.tolist() == sorted(
        pd.read_parquet(folder / "embeddings.parquet").vec_id
    )
    assert (answer.kept == (answer.index == answer.component_id)).all()


@of(queries.packed_sequences)
def test_packing_is_contiguous_and_near_optimal(answer, docs):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    for piece in answer.itertuples():
        ids = [
            *tokenizer.encode(docs.text[piece.Index], add_special_tokens=False).ids,
            1,
        ]
        id_bytes = b"".join(
            token.to_bytes(4, "little") for token in ids[piece.start :][:4096]
        )
        assert (piece.length, piece.ids_crc32) == (
            len(id_bytes) // 4,
            zlib.crc32(id_bytes),
        )
    ordered = answer.sort_values(["sequence_id", "offset"]).reset_index()
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == ordered.offset + ordered.length
    ).all() and end_offsets.max() <= 4096
    assert answer.sequence_id.nunique() <= 1.01 * answer.length.sum() / 4096


@of(queries.lattice_scores)
def test_held_out_per_token_likelihood_is_higher_for_high_quality_text(answer, docs):
    assert answer.held_out.tolist() == in_fold(docs, 2, 7)
    assert (answer.train_tokens == answer.n_tokens[~answer.held_out].sum()).all()
    score_per_token = (
        (answer.score / answer.n_tokens)[answer.held_out].groupby(docs.quality).mean()
    )
    assert score_per_token[0] < score_per_token[1] < 0


@of(queries.simhash_duplicates)
def test_fingerprints_are_hex_and_duplicates_share_a_component(answer, docs):
    assert answer.fingerprint[:50].tolist() == [
        f"{fingerprint(text):016x}" for text in docs.text[:50]
    ]
    assert answer.component_id.groupby(docs.text).nunique().max() == 1


@of(queries.kd_tree_shards)
def test_shards_are_balanced_and_small_duplicate_groups_are_colocated(answer, docs):
    assert answer["size"].tolist() == [len(text.encode()) + 8 for text in docs.text]
    sizes = answer.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(24))
    assert (sizes - sizes.mean()).abs().max() < answer["size"].max() / 2
    is_small_group = answer["size"].groupby(docs.text).sum() <= sizes.mean() / 10
    assert answer.shard.groupby(docs.text).nunique()[is_small_group].max() == 1


@of(queries.page_main_texts)
def test_main_text_matches_article_element(answer, folder):
    for page in pd.read_parquet(folder / "pages.parquet").itertuples():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        assert answer.text[page.page_id] == " ".join(
            html.unescape(re.sub("<.*?>", " ", article)).split()
        )


@of(queries.deduplicated_lines)
def test_removes_only_duplicate_lines_and_leaves_no_long_duplicate_passages(
    answer, docs
):
    seen_lines, seen_passages = set(), set()
    for doc_id, text in docs.text.items():
        lines, removed = text.split("\n"), set(answer.removed_lines[doc_id])
        assert answer.text[doc_id] == "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        for i, line in enumerate(lines):
            passage = tuple(lines[i : i + 10])
            assert line in seen_lines or i not in removed
            assert (
                len(set(passage)) < 10
                or passage not in seen_passages
                or i + 5 in removed
            )
            seen_lines.add(line)
            seen_passages.add(passage)
    assert answer.n_removed_lines.sum() > 0
