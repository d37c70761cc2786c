"""The corpus operators on small made-up documents, with odd rows, against
plain statements of what they return."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pytest

from paylens.llm import near_duplicates as near_duplicates_module
from paylens.llm import quality_model
from paylens.llm.components import connected_components
from paylens.llm.decontamination import find_leaks
from paylens.llm.exact_substrings import _narrowed, _split_groups, remove_repeats, repeated_in_group
from paylens.llm.html_text import extract_text, main_text
from paylens.llm.line_dedup import drop_shared_lines
from paylens.llm.near_duplicates import near_duplicates
from paylens.llm.packing import hilbert_keys, pack_documents
from paylens.llm.personal_data import find_personal_data
from paylens.llm.quality_rules import apply_quality_rules
from paylens.llm.suffix_sort import common_prefix, deep_shallow_order
from paylens.llm.warc import archive_pages, write_archives
from tests.llm import brute_force

SCHEMA = "doc_id long, text string, lang string, source string, n_lines int, path string"


def made_up_texts() -> list[tuple]:
    """Made-up documents: prose from few syllables, copies, near copies, shared
    lines and passages, one long text, and texts without words."""
    chance = random.Random(5)
    word = lambda: "".join(chance.choice(["an", "Be", "ço", "di", "eu"]) for _ in range(chance.randint(1, 4)))
    prose = lambda n: " ".join(word() + chance.choice(["", "", "", ".", "\n"]) for _ in range(n))
    passage, line = prose(90), "A line that many of these documents hold"
    texts = [prose(chance.randint(1, 150)) for _ in range(25)]
    base = prose(120).split(" ")
    texts += [" ".join(base), " ".join(base), " ".join([*base[:60], "changed", *base[61:]])]
    texts += [prose(20) + passage + prose(20), passage, "x" + passage[3:] + f"\n{line}\n", f"{line} \nother\n  {line.upper()}"]
    texts += ["ab " * 400, "one two", "One  TWO", "", None, " \n\t", "###", prose(3000), "á \U0001f600 word\x0bword"]
    # made-up personal data
    texts += ["mail a.b@c-d.example.org, card 4111 1111-1111 1111, +1 (803) 555-5351 or 10.0.0.255 and 10.0.0.256.7.8.9",
              "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999999999999999999999999 +12 5", "call (555) 010-9999 or token = \"" + "0af3" * 10 + '"']
    return [(i, t, "en" if i % 3 else None, f"s{i % 2}", i, "/x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def pairs(rows):
    return [r[:2] for r in rows]


def test_quality_rules(docs, rows, nothing):
    got = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    for doc, text in pairs(rows):
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) == brute_force.statistics(text)
        assert not (r.base_failed and r.kept)
    assert apply_quality_rules(nothing).count() == 0


def test_quality_rules_reject_menus_and_symbols(spark):
    # made-up prose, and made-up junk from the same words
    chance = random.Random(8)
    words = [a + b + c for a in ("ba", "de", "lo", "mi", "ru") for b in ("na", "ser", "ti") for c in ("", "n", "la", "res")]
    some = lambda n: [chance.choice(words) for _ in range(n)]
    prose = lambda: " ".join(" ".join(some(chance.randint(6, 12))).capitalize() + "." for _ in range(12))
    clean = [prose() for _ in range(150)]
    junk = [" | ".join(some(n)) for n in (22, 26, 30, 60)] + [" ".join(w + "#" for w in some(n)) for n in (18, 24, 60)]
    texts = spark.createDataFrame(
        [(i, t, "en", "s") for i, t in enumerate(clean + junk)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in apply_quality_rules(texts).collect()}
    assert not any(r.base_failed for r in got.values())
    assert [i for i in got if got[i].kept != (i < len(clean))] == []


def test_repeated_substrings(docs, rows, nothing):
    for together in (0, 64):  # all groups counted by hash, or sorted
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, brute_force.sha(bytes(r.kept)))
               for r in remove_repeats(docs, 100, together).collect()}
        expected = brute_force.without_repeats([t for _, t in pairs(rows)], 100)
        assert got == {doc: x for (doc, _), x in zip(pairs(rows), expected)}
    assert remove_repeats(nothing).count() == 0


def test_common_passages_are_split_in_proportion_to_their_documents(spark):
    # made-up documents around one passage, each with other words before and after it
    chance = random.Random(3)
    passage = "".join(chance.choices("abcdefgh ", k=150))
    texts = ["".join(chance.choices("abcdefgh ", k=120)) + passage + "".join(chance.choices("abcdefgh ", k=120))
             for _ in range(60)]
    pieces = spark.createDataFrame(
        [(1, i, 70, 51, 50, False, 60, bytearray(t.encode()[70:220])) for i, t in enumerate(texts)],
        "gram long, doc long, start long, count int, at int, known boolean, kinds long, bytes binary")
    runs = [_narrowed(pieces, 100, width).count() for width in (16, 4)]
    assert runs == [60 * 4, 60 * 13]
    found, small = _split_groups(pieces, 100, 1)
    starts = {(r.doc, start) for part in found for r in part.collect() for start in range(r.first, r.last - 99)}
    strings = [(i, start, t[start : start + 100]) for i, t in enumerate(texts) for start in range(70, 121)]
    times = Counter(string for _, _, string in strings)
    assert starts == {(i, start) for i, start, string in strings if times[string] > 1}
    assert sum(part.where("kinds > 1").count() for part in small) == 0


def test_suffix_order_is_sorted_with_common_prefixes():
    chance = random.Random(2)
    strings = [b"ab" * 30 + bytes(chance.choices(b"ab", k=chance.randint(0, 9))) for _ in range(200)] + [b"", b"a"]
    order = deep_shallow_order(strings, 8)
    found = [strings[i] for i, _ in order]
    assert found == sorted(strings) and sorted(i for i, _ in order) == list(range(len(strings)))
    for (_, common), a, b in zip(order[1:], found, found[1:]):
        assert common == common_prefix(a, b) or common_prefix(a, b) < 12
    assert list(repeated_in_group([b"xy", b"zy"], [b"abcd", b"abcd"], [2, 2], [False, False], 4)) == [(0, 1, 1), (1, 1, 1)]


def test_near_duplicates(docs, rows, nothing):
    got = sorted(tuple(r) for r in near_duplicates(docs).drop("text_key").collect())
    assert got == sorted(brute_force.near_groups(pairs(rows)))
    assert near_duplicates(nothing).count() == 0


def test_near_duplicates_in_large_families(spark, monkeypatch):
    # documents of one template, so alike that all nodes must branch; each has one near-duplicate
    monkeypatch.setattr(near_duplicates_module, "SMALL_NODE", 6)
    monkeypatch.setattr(near_duplicates_module, "FEW_OUTSIDE", 0)
    run = lambda name, n: " ".join(f"{name}w{i}" for i in range(n))
    texts = [(i, f"{run('t', 300)} {run(f'p{i // 2}', 20)} {run(f'd{i}', 44)}") for i in range(800)]
    got = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2] == []


def test_likely_groups_join_similar_sets_of_different_components():
    import numpy as np

    chance = np.random.default_rng(3)
    base = chance.integers(-128, 128, (90, 128), dtype=np.int8)
    sketches = np.repeat(base, 4, axis=0)  # 90 families of 4
    sketches[::4, :20] = 0
    sizes, components = np.repeat(np.arange(90) % 7 * 100 + 100, 4), np.arange(360)
    sizes[3::4] *= 2  # too large for their family
    components[8:12] = 5  # already joined
    group = near_duplicates_module.likely_groups(sketches, sizes, components, 75).reshape(90, 4)
    joined = [i for i in range(90) if i != 2]
    assert (group[joined, :3] == group[joined, :1]).all() and len(set(group[joined, 0])) == 89
    assert (group[:, 3] == -1).all() and (group[2] == -1).all()


def test_branching_is_independent_of_other_branches():
    import numpy as np

    values = np.random.default_rng(4).integers(-2**63, 2**63 - 1, 700)
    one, two = values[:600], values[86:686]  # three quarters of all are shared
    paths = np.arange(4000)
    together = near_duplicates_module.child_paths(one, paths) == near_duplicates_module.child_paths(two, paths)
    assert abs(together.mean() - 0.75**4) < 0.02
    # how many of six independent children keep the pair
    assert abs((~together.any(axis=1)).mean() - (1 - 0.75**4) ** 6) < 0.03


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 3), (20, 21), (30, 30)] + [(100 + i, 101 + i) for i in range(30)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{n: 1 for n in (1, 2, 3, 7, 8, 9)}, 20: 20, 21: 20, **{100 + i: 100 for i in range(31)}}


def test_shared_lines(docs, rows, nothing):
    got = sorted((r.doc_id, r.n_lines, r.n_dropped, brute_force.sha(r.text)) for r in drop_shared_lines(docs).collect())
    assert got == sorted(brute_force.without_shared_lines(pairs(rows)))
    # a filter so small that it suspects every line changes nothing
    few = sorted((r.doc_id, r.n_dropped) for r in drop_shared_lines(docs, bits=64).collect())
    assert few == [(doc, n) for doc, _, n, _ in got]
    assert drop_shared_lines(nothing).count() == 0


def test_personal_data(docs, rows, nothing):
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    for doc, text in pairs(rows):
        assert [tuple(s) for s in got[doc].exact] == brute_force.personal_spans(text)
        assert set(map(tuple, got[doc].exact)) <= set(map(tuple, got[doc].spans))
    assert find_personal_data(nothing).count() == 0


@pytest.mark.parametrize("cached", [0, 3, 1000])
def test_word_tokens_are_those_of_whole_texts(monkeypatch, cached):
    import os

    from paylens.llm import packing

    monkeypatch.setattr(packing, "_CACHED_WORDS", cached)
    words = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # made up to hold everything that the vocabulary treats in its own way
    texts = [
        "", "  ", "a<|ENDOFTEXT|>b <|endoftext|>X,y", "don't'S, 'tab ll'Re5 A,,B..c'd''s", "\u0391\u03a3, e\u0301, =\u0338,",
        "a\u2014 \u2014,b\u00a0c\u2003d\x85e \x1cf", "\u0130, i\u0130.", "T\u0308 H\u0331x J\u030c.", "<|startofTEXT", "abc1x abc abc",
        " ".join(f"a{chr(c)} {chr(c)}e" for c in range(161, 700))]
    whole = [b"".join(i.to_bytes(4, "little") for i in words.tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert words.encode(texts) == whole
    assert [words.encode([t])[0] for t in texts] == whole


def test_all_texts_of_a_batch_are_cut_into_pieces_together():
    import os

    from paylens.llm import packing

    words = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert words._pieces(["Ab,c ", "", "x", "1d2-e\n", "T\u0308 f,", "g"]) == [
        [b"ab", b",c"], [], [b"x"], [b"1d", b"2-e"], ["T\u0308".encode(), b"f,"], [b"g"]]


def test_packing(docs, rows, nothing):
    import os

    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, sequence_tokens=256).collect():
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
    for doc, text in pairs(rows):
        ids = model.encode(text or "", add_special_tokens=False).ids + [2]
        joined = b"".join(x for _, x, _ in sorted(texts[doc]))
        assert zlib.crc32(joined) == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        assert {n for _, _, n in texts[doc]} == {len(ids)}
    for places in sequences.values():
        size = 0
        for offset, length in sorted(places):
            assert offset == size
            size += length
        assert size <= 256 and size & (size - 1) == 0
    assert pack_documents(nothing).count() == 0


def test_hilbert_neighbours_are_adjacent_cells():
    import numpy as np

    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_benchmark_items(spark, docs, rows, nothing):
    item = " ".join(rows[-5][1].split()[700:740])  # from the middle of the long text
    items = spark.createDataFrame(
        [(1, item, "a"), (2, "never in any of these documents at all", "b"), (3, "ONE two", "c"), (4, None, "d"),
         (5, "", "e")], "item_id long, text string, doc_id string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    expected = set()
    for doc, text in pairs(rows):
        if brute_force.shingle_set(item) <= brute_force.shingle_set(text):
            expected.add((doc, 1))
        if "one two" in " ".join(brute_force.words(brute_force.fold(text or ""))).replace("  ", " "):
            expected.add((doc, 3))
    assert got == expected and any(i == 1 for _, i in got)
    assert find_leaks(docs, items, block_shingles=10).count() == len(got)
    assert find_leaks(nothing, items).count() == find_leaks(docs, items.limit(0)).count() == 0


def test_page_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Menu</a></ul></nav>
        <div class="ad">Buy</div><article><h1>Head &amp; line</h1><p>Short.<p>Two
        lines <b>here<br>now<div class="comments"><p>Reader</p></div></article><footer>&copy; x</footer>"""
    assert main_text(page) == "Head & line\nShort.\nTwo lines here now"
    plain = "<div id=menu>Home</div><div>" + "Words of the text. " * 9 + "</div><div>End.</div><script>var a='<p>'</script>"
    assert main_text(plain) == ("Words of the text. " * 9).strip() + "\nEnd."
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<" * 5000, "x"), (None, "<p>a", "x")],
                                "page_id long, html string, text string")
    assert {r.page_id: r.text for r in extract_text(odd).collect()}[1] == ""


@pytest.mark.parametrize("opening, closing", [
    ('<div class="content-sidebar-wrap">', "</div>"), ('<div class="layout has-sidebar">', "</div>"),
    ('<div class="post with-comments">', "</div>"), ('<form action="/">', "</form>"),
    ('<article class="has-comments">', "</article>")])
def test_page_text_in_wrappers(opening, closing):
    text = "A calm river ran along the green hills until evening, and nobody spoke of it."
    around = '<aside><article>Teaser</article></aside><div class="comments"><p>Reader</p></div>'
    for before, after in (("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>")):
        page = f"<body>{opening}{before}<p>{text}</p><p>Short.</p>{after}{around}{closing}<footer>Site</footer>"
        assert main_text(page) == f"{text}\nShort."
        assert main_text(f"{page}<div>{text * 3}</div>").startswith(f"{text}\nShort.")
    # no such element, but most of the page's text
    page = f"<body>{opening}<div>{text * 2}</div><div class=comments>Reader</div>{closing}<footer>Site</footer>"
    assert main_text(page) == text * 2


def test_page_text_keeps_links_and_short_paragraphs():
    sources = "".join(f"<li><a href='/{i}'>Source {i}</a></li>" for i in range(6))
    listed = [f"Source {i}" for i in range(6)]
    page = f"<nav>Menu</nav><article><p>Short.</p><ul>{sources}</ul><p>End.</p><p><a href='/'>More</a></p></article>"
    assert main_text(page).split("\n") == ["Short.", *listed, "End.", "More"]
    assert main_text(f"<div>Site</div><article><ul>{sources}</ul></article>").split("\n") == listed
    # no article element: each paragraph in a div of its own
    lines = [f"Paragraph {i} of a calm text about rivers." for i in range(8)]
    page = "".join(f"<div><div><p>{x}</p></div></div>" for x in lines)
    assert main_text(f"<main><a href='/'>Skip</a></main>{page}").split("\n")[-8:] == lines
    assert main_text(page).split("\n") == lines


def test_surges_and_dives_choose_the_text():
    text = "A calm river ran along the green hills until evening, and nobody spoke of it."
    story = f"<article><p>Short.</p><p>{text}</p><p>{text}</p><p><a href='/'>More</a></p></article>"
    wanted = f"Short.\n{text}\n{text}\nMore"
    links = "".join(f"<div><a href='/{i}'>A link of some length {i}</a></div>" for i in range(5))
    # the text dives to links after the first article and does not surge in the second
    assert main_text(f"<div>Today</div>{story}{links}<article><p>Tiny.</p></article>") == wanted
    # without such elements, the links after the text are left out
    assert main_text(f"<div>{text}</div><div>{text}</div>{links}") == f"{text}\n{text}"


def test_page_text_beside_teasers():
    text = "A calm river ran along the green hills until evening, and nobody spoke of it."
    page = f'<div class="layout has-sidebar"><div>{text}</div><div class="related"><article>Teaser</article></div></div>'
    assert text in main_text(page)
    # a reader's comment is an article of its own
    page = f'<article><p>{text}</p><div id="comments"><article class="comment">Reader</article></div></article>'
    assert main_text(page) == text


def test_archives_give_back_every_page(spark):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a/ b", long), (5, None, long), (3, "u", long + "x"), (4, "u", "short"), (6, "u", "short"),
             (7, "u", None), (None, "u", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in archive_pages(df).collect()}
    for page, _, text in pages:
        data, r = (text or "").encode(), got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = page == 1
        assert (r.record_type, r.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert r.html == (None if revisit else text or "")
    assert archive_pages(df.limit(0)).count() == 0


def test_quality_model_learns_what_is_held_out(spark):
    chance = random.Random(3)
    good = lambda: " ".join(chance.choice(["the", "river", "was", "calm", "today", "and", "we"]) for _ in range(40)) + "."
    bad = lambda: " ".join(chance.choice(["win", "$$$", "now", "###", "the", "and"]) for _ in range(40))
    rows = [(i, good() if i % 2 else bad()) for i in range(240)] + [(999, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)], "doc_id long, quality int")
    model = quality_model.train(docs, labels)
    scores = {r.doc_id: r.quality_score for r in quality_model.score_documents(docs, model).collect()}
    assert all((scores[i] > 0.7) == bool(i % 2) for i in range(160, 240)) and 0 <= scores[999] <= 1
    assert quality_model.train(docs, labels.limit(0)).score(["any"])[0] == 0.5


def test_archives_are_the_same_on_every_run(spark, tmp_path):
    pages = [(i * i, f"http://a/{i}", f"<p>{i % 700}</p>" * (i % 90)) for i in range(6000)] + [(None, None, None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    runs = [write_archives(df.repartition(n), str(tmp_path / str(n)), roll_bytes=40_000) for n in (3, 7)]
    one, two = [sorted(map(tuple, run.collect())) for run in runs]
    assert one == two and sum(r[1] for r in one) == len(pages)
    by_range = [0] * 8
    for name, records, *_ in one:
        by_range[int(name.split("-")[1])] += records
    assert max(by_range) < 2 * min(by_range)
