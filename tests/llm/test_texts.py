"""Text operators against brute force, round trips and held-out accuracy on small tables made up here."""

import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm import chat_format, line_frequency, page_text, personal_data, quality_trees, unigram_pieces


def words_in_repeated_windows(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)})


def test_rules_match_plain_counting(spark):
    rng = random.Random(7)
    texts = [None, "", " \t", "a b", "x\nx\n\nx\r\nX", "é ñ # $ ||\x0b<a>"]
    for _ in range(120):
        texts.append("".join(rng.choice(["a", "b", "cc", " ", " ", "\n", "  ", "#"]) for _ in range(rng.randint(0, 150))))
    docs = spark.createDataFrame([(i, t, None if i % 7 else "h", "clash") for i, t in enumerate(texts)], "doc_id long, text string, source string, kept string")
    rows = {r["doc_id"]: r for r in line_frequency.judge_lines(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = words_in_repeated_windows(words)
        r = rows[i]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == repeated, text
        assert r["base_failed"] == (len(words) < 50 or 100 * repeated > 50 * len(words))


def test_template_lines_deplete_a_document(spark):
    rng = random.Random(8)
    fresh = lambda n: " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(n))
    notice = fresh(60)
    rows = [(i, f"{notice.upper()} \n{fresh(20)}", "shop") for i in range(30)]  # mostly the notice
    rows += [(100 + i, f"{notice}\n{fresh(200)}", "shop") for i in range(5)]  # mostly their own text
    rows += [(200, f"{notice}\n{fresh(20)}", "elsewhere")]
    copied = fresh(90)
    rows += [(300 + i, copied, "shop") for i in range(40)]  # copies are no template
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r["doc_id"]: r for r in line_frequency.judge_lines(docs, max_template_share=0.5).collect()}
    assert {i for i, r in out.items() if not r["kept"]} == set(range(30))
    assert out[3]["template_lines"] == [0] and out[200]["template_lines"] == []
    left = spark.createDataFrame([("a\nb\nc", [0, 2])], "text string, n array<int>").select(line_frequency.drop_lines(F.col("text"), F.col("n")))
    assert left.first()[0] == "b"


def test_white_space_does_not_hide_depletion(spark):
    rng = random.Random(12)
    fresh = lambda n: " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(n))
    rows = []
    for host, template, gap in (("below", 79, ""), ("above", 81, ""), ("indented", 81, "\n" + " " * 2000)):
        notice = fresh(template)
        rows += [(len(rows) + i, f"{notice}{gap}\n{fresh(100 - template)}", host) for i in range(25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in line_frequency.judge_lines(docs).collect() if r["kept"]}
    assert kept == {i for i, _, host in rows if host == "below"}


# Chat turns made up to look like the template's own markup.
TRICKS = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|x", "<", "|im_end|>", "<|im_sep|>", "", None, "plain\ntext", "a<|b", "\\"]


def test_chats_read_back(spark):
    rng = random.Random(9)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "<|im_sep|>"]), rng.choice(TRICKS)) for c in range(40) for t in range(rng.randint(1, 6))]
    rows += [(None, None, "user", "x"), (None, None, "user", "x"), (7, 0, "assistant", "twice")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat_format.format_chats(turns).withColumn("turns", chat_format.parse(F.col("formatted"))).collect()
    found = {r["conv_id"]: r for r in out}
    for c in {r[0] for r in rows}:
        own = sorted(((-1 if t is None else t, r or "", x or "") for i, t, r, x in rows if i == c))
        r = found[c]
        assert [(t["role"], t["text"]) for t in r["turns"]] == [(a, b) for _, a, b in own]
        assert "".join(s["text"] for s in r["segments"]) == r["formatted"]
        learned = [re.sub(r"<(\\*)\\\|", r"<\1|", s["text"]) for s in r["segments"] if s["learn"]]
        assert learned == [b for _, a, b in own if a == "assistant"]
    assert chat_format.format_chats(turns.limit(0)).count() == 0


def test_no_mark_stays_inside_a_text(spark):
    # Made-up turns that each hold a single mark.
    rows = [(c, t, role, f"a{mark}b") for c, mark in enumerate(["<|im_end|>", "<|im_sep|>", "<|im_start|>"]) for t, role in enumerate(["user", "assistant"])]
    out = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in out.withColumn("turns", chat_format.parse(F.col("formatted"))).collect():
        assert [r["formatted"].count(m) for m in ("<|im_start|>", "<|im_sep|>", "<|im_end|>")] == [2, 2, 2]
        assert [(t["role"], t["text"]) for t in r["turns"]] == [x[2:] for x in rows if x[0] == r["conv_id"]]


def test_added_spans_never_overlap_patterns():
    rng = random.Random(11)
    # Made-up numbers and addresses, and a field that calls every token a phone number.
    parts = ["+1 555 123 4567 ", "5551234567 ", "(555) 123-4567 ", "a@b.example ", "10.0.0.1 ", "4111 1111 1111 1111 ", "word "]
    field = personal_data.Field(np.eye(30, 5, 4) * 9, np.zeros((5, 5)), np.zeros((5, 5)))
    added = 0
    for _ in range(300):
        spans = personal_data.find_spans(field, ["".join(rng.choice(parts) for _ in range(12))])[0]
        base = [s for s in spans if s[3]]
        for _, start, end, own in spans:
            if not own:
                added += 1
                assert not any(s < end and e > start for _, s, e, _ in base)
    assert added


def plain_patterns(text):
    """The four patterns, applied directly."""
    digits = lambda s: re.sub(r"[^0-9]", "", s)
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 16 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= len(digits(m[0])) <= 15]
    return found


def test_patterns_match_plain_expressions():
    rng = random.Random(3)
    # Made-up fragments of addresses and numbers.
    parts = ["a", "b@", "@", "c.d", ".", "1", "12", "255", "300", "+", "+1", " ", "-", "(555)", "4111111111111111", "_", "x@y.z", "10.0.0.1", "٣", "\n"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert personal_data.pattern_spans(text) == plain_patterns(text), text


def test_skip_links_find_a_number_again(spark):
    rng = random.Random(5)
    # Made-up numbers and addresses.
    phone = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows = [(i, f"call {phone()} or write a{i}@mail.example.com about version 3. since 2019, from 10.{i % 250}.0.7 ok") for i in range(300)]
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    field = personal_data.fit_personal_data(docs)
    text = "Call +1 (414) 555-7134 today. Version 4.0 of 2021 is out. Again: (414) 555-7134."
    spans = personal_data.find_spans(field, [text])[0]
    assert [(text[a:b], base) for _, a, b, base in spans] == [("+1 (414) 555-7134", True), ("(414) 555-7134", False)]
    # Far more repeats than one, in other forms and beside other numbers.
    for again in ("(414) 555-7134", "414-555-7134", "4145557134", "414 555 7134"):
        text = "Call +1 (414) 555-7134 today. " + f"Version 4.0 of 2021: {again} is open. " * 40
        found = [text[a:b] for _, a, b, base in personal_data.find_spans(field, [text])[0] if not base]
        assert found == [again] * 40, again
    masked = docs.select("doc_id", personal_data.mask_personal_data(field, F.col("text")).alias("text")).collect()
    masked = {r["doc_id"]: r["text"] for r in masked}
    assert masked[0] == "call [PHONE] or write [EMAIL] about version 3. since 2019, from [IP] ok"
    assert masked[1000] is None and masked[1001] == ""


def test_quality_learns_from_statistics(spark):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("lo", "re", "mi", "sta") for b in ("ra", "ne", "k", "tion", "s")]
    good = lambda: " ".join(rng.choice(words) for _ in range(rng.randint(5, 200))) + "."
    bad = lambda: " ".join(f"{rng.choice(words)}###" for _ in range(rng.randint(5, 200)))
    rows = [(i, good() if i % 4 else bad(), int(i % 4 > 0)) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    odd = spark.createDataFrame([(9000, None, None), (9001, "", None), (None, "x", 1)], table.schema)
    docs = table.unionByName(odd).drop("quality")
    labels = table.unionByName(odd).select("doc_id", "quality")
    model = quality_trees.fit_quality(docs, labels.where("doc_id % 2 = 0 or doc_id is null"))
    scored = docs.withColumn("score", quality_trees.quality_score(model, F.col("text"))).collect()
    score = {r["doc_id"]: r["score"] for r in scored}
    assert all(0 <= s <= 1 for s in score.values())
    held_out = [(score[i], label) for i, _, label in rows if i % 2]
    assert np.mean([(s >= 0.5) == label for s, label in held_out]) > 0.97
    unlabelled = quality_trees.fit_quality(docs, labels.limit(0))
    assert unlabelled.score(np.zeros((2, len(quality_trees.STATISTICS)))).tolist() == [0.5, 0.5]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home page">
<header><a href=/>Site</a><p>The best site of all the sites that we know about anywhere</p></header>
<div id="cookie-notice">We use cookies to improve your experience on this site and others.</div>
<div class="sidebar"><h3>Popular</h3><ul><li><a href=x>One two</a></ul></div>
<div class="post"><header><h1>Title &amp; more</h1></header><p>First para&#103;raph with <a href="x>y">a link</a> and
many   more words.<br>Next line.<p>Short.<ul><li>item<li>two</ul><script>if(a<b){"<p>no</p>"}</script>
<div class="share"><a href=x>Tweet this</a></div></div>
<section id="comments"><p>Great post, I enjoyed each of the many words that you have written here!</p></section>
<form><p>Sign up for the letter that we send every week</p></form><footer>&copy; Site</footer></body></html>"""


def test_page_text_is_the_article(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p"), (5, PAGE[: PAGE.index("<ul><li>item")] + "<div cl")], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in pages.select("page_id", page_text.page_text(F.col("html")).alias("text")).collect()}
    start = "Title & more\nFirst paragraph with a link and many more words. Next line.\nShort."
    assert got == {1: start + "\nitem\ntwo", 2: "", 3: "", 4: "", 5: start}


def main_text(html):
    return page_text.main_text(page_text.fit_blocks(), html)


def test_text_after_a_script_stays():
    page = "<article><p>Before it.</p><script>for(i=0;i<n;i++)f(i);</script><p>After it.</p><style>a<b{}</STYLE ><p>At the end.</p></article>"
    assert main_text(page) == "Before it.\nAfter it.\nAt the end."
    assert main_text("<article><p>Before it.</p><script>if(a<b)f('</scripts>')") == "Before it."


def test_names_of_wrappers_and_anchors_do_not_hide_the_article():
    text = "<p>The first paragraph.</p>"
    for wrapper in ("<div class='layout has-sidebar'>", "<form id=search-form>", "<div id=header-wrap><div class=with-nav>"):
        assert main_text(f"<body>{wrapper}<article>{text}</article>") == "The first paragraph."
        assert main_text(f"<body>{wrapper}<main>{text}</main>") == "The first paragraph."
    page = f"<article>{text}<section id='related-work'><h2 id='search-results'>Results</h2><p>Others found it.</p></section>"
    assert main_text(page) == "The first paragraph.\nResults\nOthers found it."
    # Comments and teasers stay out, also as article elements.
    page += "<section id=comments><article><p>I like it.</p></article></section></article>"
    page += "<div class=related><article><p>Another story.</p></article></div><aside><article><p>An advert.</p></article></aside>"
    assert main_text(page) == "The first paragraph.\nResults\nOthers found it."


def test_links_inside_an_article_stay():
    page = "<ul><li><a href=/>Home</a><li><a href=/a>All stories</a></ul><article><h2><a href=x>A linked heading</a></h2><p>Some text.</p>"
    page += "<ol><li><a href=y>First reference, 2001</a><li><a href=z>Second</a></ol></article><p><a href=/b>Next story</a></p>"
    assert main_text(page) == "A linked heading\nSome text.\nFirst reference, 2001\nSecond"


def best_score(word, scores, fallback):
    """Plain Viterbi over the characters of one word."""
    best = [0.0]
    for end in range(1, len(word) + 1):
        options = [best[i] + scores[word[i:end]] for i in range(end) if word[i:end] in scores]
        if word[end - 1] not in scores:
            options.append(best[end - 1] + fallback)
        best.append(max(options))
    return best[-1]


def test_pieces_are_optimal_and_decode(spark):
    pieces = unigram_pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = unigram_pieces.UnigramEncoder(pieces)
    rng = random.Random(2)
    texts = ["", " ", " a  b ", "▁x ▁", "日本語 🎉 текст", "\n\t x", "é" * 50, "x" * 3000, "internationalisation of the thing"]
    texts += ["".join(rng.choice("abcdefgh inést,.") for _ in range(80)) for _ in range(200)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert encoder.decode(ids) == text
    scores = {t.decode(): s for t, s in zip(pieces.text, pieces.score) if t}
    for word in {" " + w for t in texts[8:] for w in t.split(" ") if w}:
        ids = np.frombuffer(encoder.best_pieces([word.encode()])[0], "<i4")
        assert abs(sum(pieces.score[i] for i in ids) - best_score(word, scores, encoder._fallback)) < 1e-9
    docs = spark.createDataFrame([(1, None, "x"), (2, "a b", "y"), (None, "a b", "z")], "doc_id long, text string, pieces string")
    rows = unigram_pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert [len(r["pieces"]) for r in rows] == [0, 2, 2]


def test_tables_of_pieces_decode(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["", " ", " a  b ", "▁x", "日本語 🎉 текст", "\n\t x", "plain words", None] * 300
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = unigram_pieces.encode_pieces(docs, model)
    rows = unigram_pieces.decode_pieces(encoded, model).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    rows = unigram_pieces.encode_pieces(docs, model, decoded_col="again").collect()
    assert {r["doc_id"]: r["again"] for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    # Ids from the middle of a text, ids cut off inside a character, and none at all.
    byte_ids = unigram_pieces.load_pieces(model).byte_ids
    odd = [(byte_ids[0x61:0x63], "ab"), ([byte_ids[0x61], byte_ids[0xF0]], "a\ufffd"), ([], ""), (None, None)]
    rows = unigram_pieces.decode_pieces(spark.createDataFrame(odd, "pieces array<int>, wanted string"), model).collect()
    assert [r["text"] for r in rows] == [r["wanted"] for r in rows]


def test_names_inside_an_article_leave_the_decision_to_words_and_links():
    text = "<p>" + "A paragraph of the article that goes on for quite a few words, as they do. " * 2 + "</p>"
    own = re.sub("<.*?>", "", text).strip()
    assert main_text(f"<article><div class='content has-sidebar'>{text}</div></article>") == own
    for name in ("entry-header", "widget-title", "search-results", "related-work", "toc"):
        assert main_text(f"<article><div class='{name}'><h2>A title</h2></div>{text}</article>") == f"A title\n{own}"
        assert main_text(f"<article><div class='{name}'>{text}</div></article>") == own
        # The same words as links are navigation.
        links = f"<ul class='{name}'><li><a href='#a'>A title</a></li><li><a href='#b'>Another</a></li></ul>"
        assert main_text(f"<article>{text}{links}</article>") == own
    assert main_text(f"<article>{text}<div class='advert'>Buy it now</div><div class='cookie-notice'>We use cookies.</div></article>") == own
    assert main_text("<article><p>It holds that <math><mi>a</mi><mo>=</mo><mi>b</mi></math>.</p><fieldset>A boxed remark.</fieldset></article>") == "It holds that a=b.\nA boxed remark."


def test_words_and_links_decide_on_pages_without_an_article():
    long, short = "Enough words to be a sentence of the main text of this page, and more of them. " * 2, "Two words"
    assert main_text(f"<div><p>{long}</p></div>") == long.strip()
    assert main_text(f"<div><p><a href='x'>{long}</a></p></div>") == ""
    assert main_text(f"<div><p>{short}</p></div>") == ""


def test_template_limit_grows_with_the_host_and_lines_are_removed(spark):
    rng = random.Random(21)
    fresh = lambda n: " ".join(f"w{rng.randint(0, 10**9)}" for _ in range(n))
    notice, saying = fresh(8), fresh(8)

    def host(copies):
        """Of 250 texts each time, 100 hold the notice and 24 the saying."""
        texts = [f"{notice}\n{fresh(60)}" if i < 100 else f"{saying}\n{fresh(60)}" if i < 124 else fresh(60) for _ in range(copies) for i in range(250)]
        return spark.createDataFrame([(i, t, "h") for i, t in enumerate([*texts, None])], "doc_id long, text string, source string"), texts

    for copies in (1, 10):
        docs, texts = host(copies)
        judged = line_frequency.judge_lines(docs)
        for r in line_frequency.with_cleaned_text(judged, docs).collect():
            has = r.doc_id < len(texts) and texts[r.doc_id].startswith(notice)
            assert r.template_lines == ([0] if has else [])
            assert r.cleaned == (texts[r.doc_id].split("\n")[1] if has else None)
    assert line_frequency.judge_lines(docs.where("doc_id < 0")).count() == 0
