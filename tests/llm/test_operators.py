"""Every operator against a brute-force version, the tokeniser's own library or an
exact round trip, on rows made up for the test: NULLs, empty and long texts, repeated
rows, and extra columns named like the outputs."""

from __future__ import annotations

import base64
import itertools
import random
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import (byte_bpe, html_text, minhash, packing, pii, quality_classifier, quality_rules, simhash,
                         token_counts, warc)
from paddock.llm.components import components
from paddock.llm.queries import tokenizer_file

PARTS = ["the", " ", "  ", "\n", "Straße", "日本語", "🙂", "don't", "12", "...", "<s>", "\t", "a.b@example.com", "+1 (212) 555-0101",
         " 4111111111111111", "10.0.0.7", "##", "ΟΔΟΣ", "\x1f", "İ"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(7)
    made = ["".join(pick.choices(PARTS, k=pick.randrange(40))) for _ in range(250)]
    return [None, "", " \n ", "x" * 5_000, "word and " * 9_000, *made, *made[:20]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if i == 9 else i, t, -1, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, spans string").repartition(3)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def check_all(df, texts, value, expected) -> None:
    found = by_id(df)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert value(found[None if i == 9 else i]) == expected(text or ""), repr(text)[:200]


def test_token_counts_equal_the_library(docs, texts):
    import sentencepiece
    file = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    check_all(token_counts.token_counts(docs, file, 50), texts,
              lambda r: (r.n_tokens, r.n_bytes, r.over_limit),
              lambda t: (n := len(library.encode(t)), len(t.encode()), n > 50))


def test_byte_ids_equal_the_library_and_decode_to_the_text(docs, texts):
    import tiktoken
    file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(file, "rb"))}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    # Small chunks: many texts are stitched, one has a pre-token longer than the overlap.
    encoded = byte_bpe.encode(docs, file, chunk=60, overlap=20)
    check_all(byte_bpe.decode(encoded, file), texts, lambda r: (r.ids, bytes(r.decoded)),
              lambda t: (library.encode_ordinary(t), t.encode()))


def test_word_ids_equal_the_library(texts):
    from tokenizers import Tokenizer
    file = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    for text in texts:
        ids = np.frombuffer(packing.token_ids(text or "", file), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids


def test_signs_after_any_letter_get_the_library_ids():
    from tokenizers import Tokenizer
    file = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    letters = [c for c in map(chr, range(0x110000)) if unicodedata.category(c)[0] in "LMN" and not 0xAC00 <= ord(c) < 0xD7A4
               and not 0x3400 <= ord(c) < 0xA000 and ord(c) < 0x20000]
    for sign in "., |":
        for start in range(0, len(letters), 5_000):
            text = " ".join(f"a{c}{sign}" for c in letters[start:start + 5_000])
            ids = np.frombuffer(packing.token_ids(text, file), "<u4").tolist()
            assert ids == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once_without_gaps(docs, texts):
    rows = packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json"), 128, 1).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    for placed in [*sequences.values(), *pieces.values()]:
        end = 0
        for start, length in sorted(placed):
            assert start == end
            end += length
    assert len(pieces) == len(texts)
    assert all(sum(n for _, n in s) <= 128 for s in sequences.values())
    gaps: list[int] = []  # first fit, longest first
    for length in sorted((r.length for r in rows), reverse=True):
        fit = next((i for i, gap in enumerate(gaps) if gap >= length), None)
        if fit is None:
            gaps.append(128 - length)
        else:
            gaps[fit] -= length
    # On a few hundred coarse pieces the sum-of-squares rule stays within 2 % of it.
    assert len(sequences) <= 1.02 * len(gaps) + 1


def test_rules_count_as_a_plain_loop_does(docs, texts):
    def plain(text: str) -> tuple:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(repeated), failed)

    judged = quality_rules.judged(docs)
    check_all(judged, texts, lambda r: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                                        r.base_failed), plain)
    assert quality_rules.apply_rules(docs).count() == judged.where("kept").count()


def test_strict_spans_equal_plain_patterns_and_are_redacted(docs, texts):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}

    def expected(text: str) -> list:
        return [(kind, m.start(), m.end()) for kind, pattern in plain.items() for m in re.finditer(pattern, text)
                if kind == "email" or max(map(int, m[0].split("."))) <= 255]

    check_all(pii.personal_data(docs), texts,
              lambda r: [(s.kind, s.start, s.end) for s in r.spans if s.strict and s.kind in plain], expected)
    clean = pii.redact(docs)
    assert clean.columns == docs.columns
    left = pii.personal_data(clean).select(F.explode("spans").alias("span")).where("span.strict AND span.kind = 'email'")
    assert left.count() == 0
    assert clean.where("text is null").count() == 1


def test_numbers_in_short_groups_equal_plain_patterns(spark):
    # Made-up numbers: the digits stand in groups of one to three, with no other number near.
    pick = random.Random(5)
    made = ["call +33 6 12 34 56 78 now", "card 411 111 111 111 111 1", "+1 2 3", "4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1"]
    for _ in range(300):
        digits = pick.choice(["4111111111111111", "378282246310005", "".join(pick.choices("0123456789", k=pick.randrange(7, 21)))])
        groups = re.findall(".{1,%d}" % pick.randrange(1, 4), digits)
        made.append(pick.choice(["", "+", "no. "]) + pick.choice(" -").join(groups) + pick.choice(["", " x"]))

    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def expected(text: str) -> list:
        number = lambda m: re.sub("[^0-9]", "", m[0])
        return [("card", *m.span()) for m in re.finditer("[0-9]([ -]?[0-9])+", text)
                if 13 <= len(number(m)) <= 19 and luhn(number(m))] + [
            ("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(number(m)) <= 15]

    found = by_id(pii.personal_data(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")))
    for i, text in enumerate(made):
        assert [(s.kind, s.start, s.end) for s in found[i].spans if s.strict] == expected(text), text


def test_simhash_components_equal_brute_force(spark, docs, texts):
    prints = {i: simhash.fingerprint(t or "") for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for a, b in itertools.combinations(prints, 2):
        if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 3 and group[a] != group[b]:
            old, new = group[b], group[a]
            group = {i: new if g == old else g for i, g in group.items()}
    names = defaultdict(list)
    for i, g in group.items():
        names[g].append(i)
    for crowd in (2_000, 1):  # pair by pair, and by the way for crowded blocks
        found = by_id(simhash.near_duplicates(docs, crowd=crowd))
        for i in set(prints) - {9}:
            assert found[i].component_id == min(set(names[group[i]]) - {9})
    assert simhash.without_near_duplicates(docs.union(docs)).count() == len(names)


def test_components_of_a_long_chain(spark):
    pairs = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in components(pairs).collect()} == {(i, 0) for i in range(61)}


def test_minhash_pairs_equal_exact_similarity(spark):
    words = [f"w{i}" for i in range(120)]
    made = [" ".join(words), " ".join(words), " ".join(words[:-3]), " ".join(words[60:]), None, "", "a b"]
    members, pairs = minhash.near_duplicate_pairs(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in members.collect()} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6}
    assert [(r.a, r.b, round(r.similarity, 6)) for r in pairs.collect()] == [(0, 2, round(113 / 116, 6))]


def test_classifier_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    model = quality_classifier.train(docs, labels.where("doc_id % 5 != 0"))
    found = quality_classifier.scores(docs, model, 0.3).join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in found) >= 0.95 * len(found) > 0


def test_classifier_reads_long_runs_to_the_end():
    # Made-up runs without white space.
    for run in ("a" * 40 + "X9#" * 30, "今日は天気がいいので、" * 9 + "散歩に行きました。", "x" * 81):
        pieces = " ".join(run[i:i + 40] for i in range(0, len(run), 40))
        assert quality_classifier.features(f"see {run} now").tolist() == quality_classifier.features(f"see {pieces} now").tolist()


def test_archives_return_what_was_written(spark, scratch):
    # Made-up pages: two equal payloads, an empty one, and no id.
    rows = [(1, "http://a.example/", "<p>one"), (2, None, "<p>one"), (3, "http://b.example/ü x", None), (None, "u", "é" * 99)]
    made = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/a")
    found = {r.page_id: r for r in made.collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes, r.problem) for k, r in found.items()} == {
        1: ("revisit", 2, 6, None), 2: ("response", None, 6, None), 3: ("response", None, 0, None),
        None: ("response", None, 198, None)}


def test_large_archives_are_split_and_share_nothing(spark, scratch):
    pages = spark.createDataFrame([(i, f"u{i}", f"<html><body><p>Page {i} of many pages. {i * 7919 % 1000}</p></body></html>" * 40)
                                   for i in range(3_000)], "page_id long, url string, html string").coalesce(1)
    named = pages.select(F.col("page_id").cast("string").alias("record_id"), F.col("url").alias("uri"),
                         F.col("html").alias("payload"), F.lit(None).cast("string").alias("refers_to"))
    warc.write_archives(named, f"{scratch}/a", archive_bytes=50_000)
    files = spark.read.format("binaryFile").load(f"{scratch}/a").select("content").collect()
    assert len(files) > 2
    first = [int.from_bytes(f.content[:4], "little") for f in files]
    assert first.count(warc.DICTIONARY_FRAME) >= len(files) - 1   # the last one may be too small to learn from
    read = warc.read_archives(spark, f"{scratch}/a").select("record_id", "payload", "problem").collect()
    assert {r.record_id: bytes(r.payload).decode() for r in read if not r.problem} == {
        str(r.page_id): r.html for r in pages.collect()}
    assert warc.archive_pages(pages.limit(0), f"{scratch}/none").count() == 0


def test_faulty_records_are_reported():
    good = warc.build_record("urn:x", "http://a.example/", b"text", None, "2024-01-01T00:00:00Z")
    assert warc.read_record(good)[-1] is None
    # Deliberately damaged copies.
    for bad in (good[:-5], good.replace(b"text", b"tent"), good.replace(b"WARC-Date", b"X-Date"), b"noise"):
        assert warc.read_record(bad)[-1]


def test_main_text_leaves_page_parts_out():
    page = """<html><body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies. Please accept all of them before you read on.</div>
    <article><h1>Title</h1><p>First <i>para</i>graph &amp;\n more.<p>Short.<div class="ad">Buy this now, it is very cheap.</div>
    <section id="comments"><p>What a great article, thank you for sharing it with us!</p></section></article>
    <footer>&copy; All rights reserved.</footer></body></html>"""
    assert html_text.main_text(page) == "Title\nFirst paragraph & more.\nShort."
    assert html_text.main_text("") == html_text.main_text("<script>x()</script>") == ""


@pytest.mark.parametrize("part", [
    '<svg class="icon"/>', "<svg/>", "<svg viewBox='0 0 1 1'><title/><path d='M0'/></svg>", "<button>", "<noscript>", "<object data=x>",
    "<select><option>Red<option>Blue", "<template/>", "<script src='a.js'/>", "<div><button>Share</div></button>",
    "<svg><svg><text>Logo</text></svg><text>Logo</text></svg>", "<button type=button><div>Share</div> it</button>",
    "<noscript><p>Please turn scripts on.</noscript>", "<script>if (a<b) '<p>'</script>", "<iframe src=/a/>Old browser.</iframe>"])
def test_main_text_goes_on_after_hidden_elements(part):
    first, last = "The first paragraph of the story is here.", "The last paragraph of the story is here."
    page = f"<body><article><p>{first}</p>{part}<p>{last}</p></article></body>"
    assert html_text.main_text(page) == f"{first}\n{last}"
    assert html_text.main_text(f"<p>{first} <svg><text>Logo</text></svg>{last}") == f"{first} {last}"


def test_elements_with_longer_names_are_not_hidden():
    page = "<button-group><p>A paragraph in a custom element.</p></button-group><template-body>And one more sentence.</template-body>"
    assert html_text.main_text(page) == "A paragraph in a custom element.\nAnd one more sentence."


@pytest.mark.parametrize("names", [
    'class="post hentry tag-politics"', 'id="page" class="layout-sidebar-right"', "class=content-sidebar-wrap", "class='no-comments'",
    'class="right-sidebar"', 'id="main" class="search"', 'class="hentry category-reviews"', 'class="sticky-footer"'])
def test_containers_that_mention_a_page_part_keep_their_text(names):
    text = "The council met on Monday.\nIt agreed on a new budget for schools and roads.\nThe vote was close."
    paragraphs = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    assert html_text.main_text(f"<body><div {names}>{paragraphs}</div></body>") == text


@pytest.mark.parametrize("names", [
    'class="ad"', 'id="ad-300x250"', 'class="site-footer"', 'class="post-comments"', 'class="comment-list"', 'class="related-posts"',
    'class="c1 cookie-notice"', 'id="sidebar"', 'class="widget widget_text"', 'class="newsletter-sign-up"', 'role="navigation"'])
def test_containers_named_as_a_page_part_are_left_out(names):
    text = "The council met on Monday and agreed on a new budget."
    other = "Thank you for reading this page, please come back soon."
    assert html_text.main_text(f"<body><main><p>{text}</p></main><div {names}><p>{other}</p></div></body>") == text


def test_minimum_cut_is_the_cheapest_labelling():
    pick = random.Random(3)
    for _ in range(200):
        n = pick.randrange(1, 8)
        prefer = [pick.choice([-3, -1, -.5, .5, 1, 3]) for _ in range(n)]
        near = [{} for _ in range(n)]
        for i, j in itertools.combinations(range(n), 2):
            if pick.random() < .5:
                near[i][j] = near[j][i] = pick.choice([.5, 1, 2])
        cost = lambda labels: sum(abs(p) for p, x in zip(prefer, labels) if x != (p > 0)) + sum(
            w for i in range(n) for j, w in near[i].items() if i < j and labels[i] != labels[j])
        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(html_text.minimum_cut(prefer, near)) == pytest.approx(best)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, quality int, page_id long, html string, url string")
    model = quality_classifier.train(none, none.drop("text"))
    for result in (token_counts.token_counts(none, tokenizer_file("piece_bpe_32k.model"), 9),
                   packing.packed_documents(none, tokenizer_file("word_bpe_49k.json"), 9, 1),
                   byte_bpe.encode(none, tokenizer_file("byte_bpe_multi_50k.tiktoken")),
                   quality_rules.judged(none), pii.personal_data(none), simhash.near_duplicates(none),
                   minhash.signatures(none), html_text.extract_text(none), quality_classifier.scores(none, model, 0.3)):
        assert result.count() == 0


def test_texts_full_of_numbers_are_searched_quickly(spark):
    text = " ".join(f"{n % 97}.{n}" for n in range(100_000)) + " call +1 212 555 0101 now"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = pii.personal_data(docs).first().spans
    assert [text[s.start:s.end] for s in spans if s.strict and s.kind == "phone"] == ["+1 212 555 0101"]


@pytest.mark.parametrize("page, want", [
    ("<body><form action=x><h1>A title</h1><p>The whole page is in a form, as some systems write it.</p>"
     "<p>It has two paragraphs.</p><input type=text></form></body>",
     "A title\nThe whole page is in a form, as some systems write it.\nIt has two paragraphs."),
    ("<body><header><a href=/>Home</a></header><p>Short text.</p></body>", "Short text."),
    ("<body><article><h1>News</h1><p>Something happened in the town today, and many people saw it.</p></article>"
     "<div><h3>2 Comments</h3><ul><li>I saw it too, and it was a great thing to see in our town.</li>"
     "<li>So did I, from the other side of the street.</li></ul></div></body>",
     "News\nSomething happened in the town today, and many people saw it."),
    (None, ""), ("", "")])
def test_common_page_shapes(spark, page, want):
    rows = spark.createDataFrame([(1, page, "x")], "page_id long, html string, text string")
    assert [(r.text, r.n_chars) for r in html_text.extract_text(rows).collect()] == [(want, len(want))]
