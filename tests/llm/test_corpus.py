"""The corpus operators against brute force, public libraries and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from metric_rollup.llm import bpe, exact_dedup, fingerprints, frames, html_text, language, mixing, passages, quality, simhash, token_counts

DOCS = "doc_id long, text string, lang string, source string, n_chars long, DOC_ID string, score int, _id int"


def words(seed: int, n: int, alphabet: str = "abcdefghij") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(alphabet, k=pick.randint(2, 7))) for _ in range(n))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, empty, blank and very long texts, copies, near copies and special tokens."""
    base = words(1, 300)
    near = [base.replace(w, "changed", 1) for w in base.split()[::60]]
    texts = [None, "", " ", "\n\n", base, base.replace(" ", "\n "), *near, base.upper(), "x" * 70_000, words(2, 9_000), "日本語 🎉 é", "a<|endoftext|>b  c"]
    return [*enumerate(texts), *((100 + i, words(i, 40)) for i in range(30)), (None, base), (7, "same id")]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None, None if i is None else f"s{i % 3}", None, "other", 1, 2) for i, t in odd_texts()]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates(spark, odd):
    groups: dict[str, list] = {}
    texts = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in odd_texts()]
    for i, t in texts:
        groups.setdefault(t, []).append(i)
    keep = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = [(i, keep[t], len(groups[t]), i == keep[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in texts]
    got = [tuple(r) for r in exact_dedup.exact_duplicates(odd).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert exact_dedup.exact_duplicates(empty(spark)).count() == 0


def test_runs_merge_over_any_number_of_partitions(spark):
    rows = [(i, f"text {i % 7}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(9)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (1, 2, 5):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            runs = exact_dedup.merge_runs(exact_dedup.text_digests(docs)).select("keep_id", "copies").collect()
            assert sorted(map(tuple, runs)) == [(i, 9 if i < 4 else 8) for i in range(7)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_chain_of_near_copies_is_one_group(spark, monkeypatch):
    chain = [(1 << i) - 1 for i in range(0, 63, 3)]  # each three bits from the next
    monkeypatch.setattr(simhash, "fingerprints", lambda text, words: text.cast("long"))
    rows = [(100 - i, str(p)) for i, p in enumerate(chain)] + [(None, "0"), (3, str(0x5555_5555_5555_5555))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(i, 101 - len(chain)) for i in [None, *(100 - i for i in range(len(chain)))]} | {(3, 3)}


def test_documents_delivered_twice_are_kept_once(spark):
    a, b, c = words(31, 60), words(32, 60), words(33, 60)
    rows = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.dissimilar_documents):
        assert sorted(map(tuple, stage(spark, docs, "").collect()), key=str) == sorted([(1, a), (2, b), (None, c)], key=str)


def brute_simhash(text: str | None) -> int:
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, odd):
    rows = [(i, brute_simhash(t)) for i, t in odd_texts()]
    component = list(range(len(rows)))
    for a, (_, x) in enumerate(rows):
        for b, (_, y) in enumerate(rows[:a]):
            if (x ^ y).bit_count() <= 4 and component[a] != component[b]:
                component = [component[a] if c == component[b] else c for c in component]
    lowest = {c: min(i for (i, _), d in zip(rows, component) if d == c and i is not None) for c in set(component)}
    want = [(i, f"{x:016x}", lowest[c]) for (i, x), c in zip(rows, component)]
    assert sorted(map(tuple, simhash.near_duplicates(odd).collect()), key=str) == sorted(want, key=str)
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_links_hold_large_groups_together(spark):
    pick = random.Random(4)
    centres = [pick.getrandbits(64) for _ in range(3)]
    prints = sorted({c ^ sum(1 << b for b in pick.sample(range(64), 3)) for c in centres for _ in range(150)})
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), 4).collect()
    group = {p: p for p in signed}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for a, b in links:
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= 4
        group[top(a)] = top(b)
    assert len({top(p) for p in signed}) == 3


def test_bpe_equals_the_library(spark, odd):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    vocabulary = bpe.load_vocabulary(spark)
    ids = odd.select(F.col("text"), bpe.encode(F.col("text"), vocabulary).alias("ids"))
    for text, found, decoded in ids.select("text", "ids", bpe.decode(F.col("ids"), vocabulary)).collect():
        assert decoded == text
        assert found == (None if text is None else library.encode(text, add_special_tokens=False).ids)


def test_token_digests(spark, odd):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for i, text in odd_texts():
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), text or ""))))
    vocabulary = bpe.load_vocabulary(spark)
    assert sorted(map(tuple, bpe.digests(odd, vocabulary).collect()), key=str) == sorted(want, key=str)
    assert bpe.digests(empty(spark), vocabulary).count() == 0


def test_batches_are_bounded_unless_the_session_bounds_them(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(name)
    frames.small_batches(spark)
    assert spark.conf.get(name) == str(frames.BATCH_BYTES)
    spark.conf.set(name, "64m")
    frames.small_batches(spark)
    assert spark.conf.get(name) == "64m"
    spark.conf.unset(name)


def test_remembered_words_stay_within_their_bytes(spark, monkeypatch):
    vocabulary = bpe.load_vocabulary(spark).value
    monkeypatch.setattr(bpe, "REMEMBERED", 1 << 20)
    for i in range(40):
        texts = [words(1000 * i + n, 1, "aeiou") * 500 for n in range(100)]
        assert len(vocabulary.encode(texts)) == 100
        assert sum(len(w) + len(ids) for w, ids in vocabulary._memory.items()) < 3 << 20


def test_token_counts_equal_the_library():
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items(), *((f"<0x{b:02X}>", -99.0) for b in range(256))], 0, True))
    counter = token_counts.UnigramCounter(pieces)
    for text in ("", "the cat sat\n on it", "日本語 🎉🎉 aaaa", words(3, 400, "aehtinso")):
        assert counter.count([text]) == [sum(len(library.encode("▁" + w).ids) for w in text.split())]


def test_fingerprints_equal_all_subsets(spark, monkeypatch):
    texts = [words(i, n, "aehtinso") for i, n in enumerate([0, 1, 3, 10, 40, 150, 600, 2000] * 4)]
    near = [" ".join(t.split()[:len(t) // 8]) + " " + words(i, 20) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*enumerate(texts + near)], "doc_id long, text string")
    lexicon = fingerprints.learn_lexicon(docs, (0.0, 1.0))
    some = lexicon.fingerprints(texts + near)
    monkeypatch.setattr(fingerprints, "COMPARED", len(fingerprints.POWERS))
    every = lexicon.fingerprints(texts + near)

    def first_of_all(a: bytes, b: bytes) -> float:
        pairs = [(x, y) for x, y in zip(np.frombuffer(a, ">u2"), np.frombuffer(b, ">u2")) if x or y][:32]
        return np.mean([x == y for x, y in pairs]) if pairs else 1.0

    monkeypatch.undo()
    n = len(texts)
    for i in range(n):
        for j in (i + n, (i + 8) % n):
            assert fingerprints.likeness(some[i], some[j]) == first_of_all(every[i], every[j])
    got = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(docs, (0.0, 1.0)).collect()}
    assert got == {i: p.hex() for i, p in enumerate(some)}


def test_repeated_passages(spark):
    passage = ". ".join(words(i, 15).capitalize() for i in range(500, 504)) + "."
    own = [words(i, 80) + "." for i in range(6)]
    texts = [own[0] + " " + passage + " " + own[1], own[2] + "\n" + passage + " " + own[3], own[4], None, own[5] + " " + passage]
    got = {r.doc_id: r for r in passages.remove_repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert [got[i].text for i in (0, 2, 3)] == [texts[0], texts[2], None]
    for i in (1, 4):
        (span,) = got[i].removed
        assert texts[i][:span.start] + texts[i][span.end:] == got[i].text
        assert passage.endswith(texts[i][span.start:span.end][-200:]) and span.end - span.start > 0.8 * len(passage)


def left_of(spark, texts: list[str]) -> list[str]:
    """What is left of these texts, in order."""
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    return [r.text for r in passages.remove_repeated_passages(docs).orderBy("doc_id").collect()]


def test_unique_words_between_repeated_ones_stay(spark):
    head, foot = words(600, 25), words(601, 25)
    lists = ["\n".join(words(700 + 40 * i + j, 2, "klmnopq") for j in range(30)) for i in range(2)]
    texts = [f"{head}\n{names}\n{foot}" for names in lists]
    assert left_of(spark, texts) == [texts[0], f"{lists[1]}\n"]


def test_passages_within_lines_go_whole(spark):
    shared = [words(800 + n, n) for n in range(20, 52)]
    own = [[words(1000 * k + n, 30, "klmnopq") for n in range(33)] for k in (1, 2)]
    texts = [" ".join(x for pair in zip(mine, [*shared, ""]) for x in pair) for mine in own]
    assert left_of(spark, texts) == [texts[0], "  ".join(own[1]) + " "]


def test_repeated_lines_go_at_any_length(spark):
    texts = ["One line here.\nown\n-5", "mine\nOne line here.\n5\nmine\n", "吾輩は猫である。名前はまだ無い。どこで生れたか", "そして吾輩は猫である。名前はまだ無い。どこで生れたか、と"]
    assert left_of(spark, texts) == [texts[0], "mine\n5\n", texts[2], "そして、と"]


def test_removed_passages_equal_brute_force(spark):
    pick = random.Random(8)
    shared = [words(900 + i, pick.randint(5, 70)) for i in range(12)]
    rows = []
    for i in range(60):
        parts = [pick.choice([words(2000 + 10 * i + j, 12), pick.choice(shared), pick.choice(shared).upper()]) for j in range(pick.randint(1, 6))]
        rows.append((i, "".join(p + pick.choice([" ", "\n", "  ", ".\n"]) for p in parts)))
    found = {i: [(m.group().lower().strip(".") or m.group(), *m.span()) for m in re.finditer(r"\S+", t)] for i, t in rows}
    keeper: dict = {}
    want = {}
    for i, text in rows:
        spans, own, start = [], {}, 0
        for a in range(len(found[i]) - 19):
            run = tuple(w for w, _, _ in found[i][a:a + 20])
            if keeper.setdefault(run, i) < i or a - own.setdefault(run, a) >= 20:
                spans.append((found[i][a][1], found[i][a + 19][2]))
        for line in text.split("\n"):
            end, same = min(start + len(line) + 1, len(text)), " ".join(line.lower().split())
            if same and (keeper.setdefault(same, i) < i or same in own):
                spans.append((start, end))
            own[same], start = True, end
        gone = {n for a, b in spans for n in range(a, b)}
        want[i] = "".join(c for n, c in enumerate(text) if n not in gone)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    assert {i: r.text for i, r in got.items()} == want
    for i, text in rows:
        assert len(text) - len(want[i]) == sum(s.end - s.start for s in got[i].removed)
    assert passages.remove_repeated_passages(empty(spark)).count() == 0


def test_mixing_repeats_to_weights(spark):
    rows = [(i, "x" * 99, "large" if i % 10 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("large", 1.0), (None, 3.0), ("absent", 5.0)], "source string, weight double")
    got = {r.source: r["count"] for r in mixing.mix_sources(docs, weights).groupBy("source").count().collect()}
    assert got["large"] == pytest.approx(1000, rel=0.15) and got[None] == pytest.approx(3000, rel=0.15)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_odd_rows_are_whole(odd):
    """Operators without a threshold on content give each row a result."""
    n = odd.count()
    assert token_counts.count_tokens(odd).where("n_tokens is not null").count() == n
    assert passages.remove_repeated_passages(odd).count() == n
    assert language.identify_languages(odd).where("lang_pred = 'und' and score = 0").count() == n
    assert fingerprints.fingerprint(odd).where("fingerprint is not null").count() == n
    assert set(mixing.mix_sources(odd).columns) == set(odd.columns)


def test_quality_on_held_out_documents(spark):
    good = [(i, words(i, 60).replace(" ", ", ", 3) + ".", 1) for i in range(300)]
    bad = [(1000 + i, " ".join([words(i, 3).upper() + "!!"] * 20), 0) for i in range(100)]
    docs = spark.createDataFrame([*good, *bad, (5000, None, None), (5001, "", None)], "doc_id long, text string, quality int")
    scored = quality.score_documents(docs, docs.select("doc_id", "quality").where("quality is not null"))
    held = scored.join(docs, "doc_id").where("held_out and quality is not null")
    assert held.where("predicted = quality").count() >= 0.97 * held.count() > 0
    assert scored.where("score between 0 and 1").count() == docs.count()
    assert quality.score_documents(docs, docs.select("doc_id", "quality").limit(0)).where("score < 0.01").count() == docs.count()


def test_languages_on_held_out_documents(spark):
    alphabets = {"aa": "abcdefg", "bb": "efghijk", "cc": "øåæéüß"}
    rows = [(i, words(i, 30, alphabets[k]), k) for i, k in enumerate(list(alphabets) * 60)] + [(900, "12 34", "aa"), (901, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(docs)
    held = found.join(docs, "doc_id").where("held_out and doc_id < 900")
    assert held.where("lang = lang_pred").count() >= 0.95 * held.count() > 0
    assert {r.lang_pred for r in found.where("doc_id >= 900").collect()} == {"und"}


def test_page_layout():
    page = """<!DOCTYPE html><title>no</title><h1>Top</h1>Some <b>bold</b>
      text<p>one<p>two<br>lines<ul><li>a<li>b<ol><li>x</ol></ul><div hidden>no</div><p style="display: none">no</p>
      <table><tr><th>Name<th>Price<tr><td>Apple pie<td>3</table><script>if (a < b) "</p>"</script><pre> as
  is</pre>5 &lt; 6 <!-- no --> end"""
    assert html_text.visible_text(page) == (
        "Top\n\nSome bold text\n\none\n\ntwo\nlines\n\n- a\n- b\n  1. x\n\nName       Price\nApple pie  3\n\n as\n  is\n\n5 < 6 end"
    )
    assert html_text.visible_text("") == "" and html_text.visible_text("<div>" * 20_000 + "deep") == "deep"


def test_head_without_end_tag():
    for page in (
        "<head><title>x</title><body><p>Text", "<html><head><meta charset=utf-8><style>p{}</style>\n<p>Text</p>",
        "<head><title>x</title>\nText", "<head><head><title>x</title><body>Text",
    ):
        assert html_text.visible_text(page) == "Text"
    assert html_text.visible_text("<head><template><p>no</p></template> <noscript><p>no</p></noscript></head>") == ""


def test_only_hiding_attributes_hide():
    for tag in (
        'article title="The hidden valley"', 'div class="flex hidden md:flex"', 'div style="overflow: hidden !important"', "p data-note=it's",
        "p data-style='display:none'", 'p style="display:none; display:block"', """p style="content: 'a;display:none'" """, "dialog open", "p a='>' b",
    ):
        assert html_text.visible_text(f"<{tag}>I don't know") == "I don't know", tag
    for tag in (
        "p hidden", "p class=a HIDDEN=''", "p a='b'hidden", 'p style="color:red;DISPLAY : none !important;display:block"',
        "p style=visibility:hidden", "p style = 'display&#58;none'", 'dialog class="open"',
    ):
        assert html_text.visible_text(f"<{tag}>no") == "", tag


def test_table_cells_that_span():
    assert html_text.visible_text(
        "<table><tr><th colspan=2>Both<th>C<tr><td rowspan=2>a<td>b<td>c<tr><td>longer b<td>c2<tr><td>x<td>y<td>z</table>"
    ) == "Both         C\na  b         c\n   longer b  c2\nx  y         z"
    assert html_text.visible_text(
        "<table><tr><td rowspan=0>a<td colspan=x>A wide one<td>end<tr><td colspan=2>b<tr></tr><tr><td>c<td>d</table>"
    ) == "a  A wide one  end\n   b\n   c           d"


def test_visible_inside_hidden():
    for page in (
        "<div style='visibility:hidden'>no<p style='visibility:visible'>yes</p>no</div>",
        "<svg><title/><desc>no</desc><path d=x/><text>yes</text></svg>",
    ):
        assert html_text.visible_text(page) == "yes"
    assert html_text.visible_text("<div hidden>no<p style='visibility:visible'>no</p></div>") == ""
    assert html_text.visible_text("<table><tr><td style='visibility:hidden'>four<td>b<tr><td>1<td>2</table>") == "   b\n1  2"


def test_list_numbers():
    assert html_text.visible_text("<ol start=3><li>a<li>b<li value=9>c<li hidden>no<li></li><li>d</ol>") == "3. a\n4. b\n9. c\n11. d"


def test_tags_cut_off_by_the_end_of_a_long_page():
    for tag in ('<a b="', "<a b='", "<p ", "<title></title ", "<!-"):
        started = time.monotonic()
        assert html_text.visible_text("seen" + tag * (1_000_000 // len(tag))) == "seen", tag
        assert time.monotonic() - started < 5, tag


def test_pages_without_text_and_with_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, "", "y"), (None, "v", "<p>a", "z")], "page_id long, url string, html string, HTML string")
    assert {tuple(r) for r in html_text.extract_text(pages).collect()} == {(1, "u", None), (2, None, ""), (None, "v", "a")}
    assert html_text.extract_text(pages.limit(0)).collect() == []


def test_long_words_are_cut_between_characters():
    text = "\u6f22\u5b57" * 50 + " short " + "a\u00e9" * 30
    parts = language.word_parts(text)
    assert b"".join(parts).decode() == text.replace(" ", "") and max(map(len, parts)) <= language.LONGEST
    assert all(part.decode() for part in parts)


def test_languages_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.identify_languages(docs).collect() == []


def test_calibration_keeps_the_order_of_texts():
    random_ = np.random.default_rng(3)
    seen = random_.normal(0, 1, (400, 3))
    good = (seen[:, 0] > 0).astype(float)
    for labels in (good, 1 - good):
        model = quality.calibrate(quality.fit(seen[good == 1], seen, 0.5, steps=200), seen, labels)
        assert model.slope > 0 and (np.diff(model.score(seen)[np.argsort(model.raw(seen))]) >= 0).all()


def test_long_texts_keep_their_own_tokens(spark):
    texts = [(n, None if n == 3 else words(n % 5, 20 if n % 2 else 90_000)) for n in range(12)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    coded = docs.select("text", bpe.encode_and_decode(F.col("text"), bpe.load_vocabulary(spark)).alias("coded"))
    assert coded.where(~F.col("text").eqNullSafe(F.col("coded.text"))).count() == 0
