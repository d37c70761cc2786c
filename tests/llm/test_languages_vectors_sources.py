"""Language profiles, vector codes and source divergence on small made-up tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import queries
from paylens.llm.language_id import identify_languages, learn_profiles, text_vectors
from paylens.llm.source_divergence import source_divergence
from paylens.llm.vector_codes import candidates, compress_vectors, nearest_entries

DOCUMENTS = "doc_id long, text string, lang string, source string, language string"


def made_up_sentence(rng, syllables: list[str]) -> str:
    return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(rng.integers(3, 30)))


@pytest.fixture(scope="module")
def documents(spark):
    """Invented words of two languages, with odd rows."""
    rng = np.random.default_rng(5)
    sounds = {"xa": ["ka", "ro", "ti", "mu"], "xb": ["sch", "en", "üb", "er"]}
    rows = [(i, made_up_sentence(rng, sounds[lang]).capitalize(), lang, f"s{i % 3}", "old")
            for i, lang in enumerate(["xa", "xb"] * 60)]
    rows += [(200, None, "xa", "s1", None), (201, "", "xb", None, None), (202, "12 - 34", None, "s0", None),
             (203, "K", "xa", "s2", None), rows[0], rows[0], (None, "karo", None, None, None),
             (204, "schener über " * 20_000, "xb", "s0", None)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_languages_are_recognised_on_texts_not_learnt_from(documents):
    profiles = learn_profiles(documents.where("doc_id % 4 <> 2"))
    found = identify_languages(documents, profiles)
    assert found.columns == [*documents.columns, "language_score"]
    held_out = found.where("doc_id % 4 = 2 and doc_id < 200").collect()
    assert held_out and all(r.language == r.lang for r in held_out)
    odd = {r.doc_id: r for r in found.where("doc_id >= 200 or doc_id is null").collect()}
    assert [odd[i].language for i in (200, 201, 202)] == ["und"] * 3 and odd[202].language_score == 0
    assert odd[204].language == "xb" and odd[None].language == "xa" and odd[203].language in ("xa", "xb")
    assert all(0 <= r.language_score <= 1 for r in odd.values())


def test_nothing_learnt_and_nothing_to_identify(documents):
    nothing = documents.where("false")
    assert identify_languages(nothing, learn_profiles(nothing)).count() == 0
    assert {r.language for r in identify_languages(documents, learn_profiles(nothing)).collect()} == {"und"}


def test_letters_are_bound_by_place_and_never_across_texts():
    together, apart = text_vectors(["abc", "cba", "", "7"], 256), text_vectors(["abc"], 256)
    assert (together[0] == apart[0]).all() and (together[0] != together[1]).any() and not together[2:].any()
    assert (text_vectors(["ABC"], 256) == apart).all()


def codes_by_comparing_all(rows: list[tuple], parts: int, entries: int, rounds: int):
    rows = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.floor(np.array([r[1] for r in rows]) * 1024).astype(int).reshape(len(rows), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()

    def assign():
        squares = ((whole[:, :, None, :] - books) ** 2).sum(axis=3)
        return squares.argmin(axis=2), squares.min(axis=2)

    for _ in range(rounds):
        code, _ = assign()
        for p in range(parts):
            for e in set(code[:, p]):
                own = whole[code[:, p] == e, p]
                books[p, e] = own.sum(axis=0) // len(own)
    code, error = assign()
    listed = sorted((r[0], bytes(c.astype(np.uint8).tolist()).hex(), int(e)) for r, c, e in zip(rows, code, error.sum(axis=1)))
    return listed, books


@pytest.mark.parametrize("block", [1, 7, 64])
def test_vector_codes_equal_those_of_comparing_all(spark, block):
    rng = np.random.default_rng(block)
    centres = rng.normal(0, 1, (6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.02 * (i % 5), 8)).tolist(), i % 4 or None) for i in range(300)]
    rows += [(400 + i, rows[3][1], 1) for i in range(100)]  # equal vectors
    rows += [(600, None, 1), (601, [None] + [0.0] * 7, 1), (602, [float("nan")] * 8, 1), (603, [float("inf")] * 8, 1)]
    found = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 4, 16, 3, block)
    expected, books = codes_by_comparing_all(rows, 4, 16, 3)
    assert sorted((r.vec_id, r.code, r.error) for r in found.codes.collect()) == expected
    assert (found.codebooks == books).all()


def test_no_vectors_large_components_and_unequal_lengths(spark):
    kind = "vec_id long, embedding array<double>, label int"
    assert compress_vectors(spark.createDataFrame([(1, None, 1)], kind)).codes.count() == 0
    rows = [(1, [1e30, 0.0, 0.0, 0.0], 1), (2, [0.5] * 4, 1), (2, [0.5] * 4, 1), (3, [0.5] * 8, 1)]
    found = compress_vectors(spark.createDataFrame(rows, kind)).codes.collect()
    assert sorted((r.vec_id, r.error) for r in found) == [(1, 0), (2, 0), (2, 0)]
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 5, 1)], kind))


def test_short_lists_hold_every_nearest_entry():
    rng = np.random.default_rng(3)
    entries = rng.integers(-20, 20, (30, 3))
    for _ in range(50):
        pieces = rng.integers(-20, 20, 3) + rng.integers(0, 6, (12, 3))
        listed = candidates(pieces.min(axis=0)[None], pieces.max(axis=0)[None], entries)[0]
        assert listed[nearest_entries(pieces, entries)[0]].all()


def test_vector_code_query_sums_errors_by_label(spark, tmp_path):
    rows = [(i, [float(i % 7), float(i % 3), 0.25, float(i)], [None, 1, 2][i % 3]) for i in range(600)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.vector_codes(spark, str(tmp_path)).collect()
    expected, books = codes_by_comparing_all(rows, 4, 256, 4)
    assert sorted((r.vec_id, r.code, r.error) for r in found) == expected
    total = Counter()
    for vec_id, _, error in expected:
        total[vec_id % 3] += error
    assert all(r.label_error == total[r.vec_id % 3] for r in found)
    assert {r.codebooks_sha256 for r in found} == {sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}


def divergence_by_counting(rows: list[tuple], least: int, top: int) -> set[tuple]:
    used, groups = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in terms)
        groups[lang or "", source or ""].update(terms)
        used[lang or ""].update(terms.keys())
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in used[lang].items() if n >= least]
        sources = [s for own, s in groups if own == lang]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(groups[lang, s]) for s in sources}
        common = shares(sum((groups[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode(), "pair") for o in sources if o != s]
            terms = [(common[t] - own[s][t], t.encode(), "term") for t in kept if groups[lang, s][t] and own[s][t] > common[t]]
            for ranked in (sorted(pairs), sorted(terms)[:top]):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item, part) in enumerate(ranked)}
    return out


# With few digests most terms share theirs with others and are told apart by text.
@pytest.mark.parametrize("digest", [F.xxhash64, lambda term: F.length(term).cast("long")])
def test_divergence_equals_counting_terms_by_text(documents, digest):
    rows = [tuple(r) for r in documents.select("text", "lang", "source").collect()]
    found = source_divergence(documents, 4, 5, digest)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in found.collect()} == divergence_by_counting(rows, 4, 5)


def test_divergence_without_rows_or_frequent_terms(documents):
    assert source_divergence(documents.where("false")).count() == 0
    rare = source_divergence(documents, 10_000).collect()
    assert rare and {(r.part, r.value) for r in rare} == {("pair", 0)}
