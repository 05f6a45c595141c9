"""Text operators against plain-Python versions of what they compute, on made-up odd rows."""

import datetime
import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from quayside.llm import decontamination, html_text, line_dedup, ngram_join, pseudonyms, quality, repeated_substrings, sentencepiece_bpe

WORD = re.compile("[^\x20\x09-\x0D]+")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_measures(odd_documents, odd_texts):
    found = by_id(quality.quality_verdicts(odd_documents))
    assert len(found) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, text
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_soft_rules_count_only_on_bad_hosts(spark):
    good, noisy = " ".join(f"word{i}" for i in range(40)), " ".join(f"word{i}###" for i in range(40))
    rows = [(i, noisy if i % 2 else good, "bad") for i in range(40)] + [(100 + i, good, "fine") for i in range(400)] + [(999, noisy, "fine")]
    kept = {r["doc_id"]: r["kept"] for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_rate=0.1).collect()}
    assert all(kept[i] == (i % 2 == 0) for i in range(40)) and all(kept[i] for i in range(100, 500)) and kept[999]


def brute_components(texts):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set())
    parent = list(range(len(sets)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_similar_documents(odd_documents, odd_texts):
    found = {i: (r.n_shingles, r.component_id) for i, r in by_id(ngram_join.similar_documents(odd_documents)).items()}
    assert found == brute_components(odd_texts)


def test_similar_documents_in_a_chain(spark):
    """Each text differs a little from the one before, so the ends are linked only through the others."""
    words = [f"w{i}" for i in range(200)]
    texts = []
    for step in range(12):
        words[step * 15] = f"new{step}"
        words[step * 15 + 7] = f"more{step}"
        texts.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: (r.n_shingles, r.component_id) for i, r in by_id(ngram_join.similar_documents(df)).items()}
    assert found == brute_components(texts)


def check_repeated_substrings(documents, texts):
    found, seen = by_id(repeated_substrings.remove_repeated_substrings(documents)), set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for start in range(len(raw) - 99):
            window = raw[start : start + 100]
            gone[start : start + 100] |= window in seen
            seen.add(window)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (len(raw), int(gone.sum()), runs, kept), i


def test_repeated_substrings(odd_documents, odd_texts):
    check_repeated_substrings(odd_documents, odd_texts)


def test_repeated_substrings_of_spliced_texts(spark):
    draw = np.random.default_rng(5)
    sources = ["".join(draw.choice(list("abcdefgh é"), 600)) for _ in range(3)] + ["abcab" * 120]
    texts = []
    for _ in range(250):
        cuts = [(draw.integers(4), draw.integers(450), draw.integers(20, 150)) for _ in range(draw.integers(1, 7))]
        texts.append("".join(sources[k][a : a + n] for k, a, n in cuts))
    check_repeated_substrings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)


def test_tokens_match_the_library(odd_documents, odd_texts, tokenizer_path):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path)
    found = by_id(sentencepiece_bpe.token_digests(odd_documents, tokenizer_path))
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        packed, decoded = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        assert (found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256) == (
            len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()
        ), text


def test_line_dedup_keeps_first_copies(odd_documents, odd_texts):
    found = by_id(line_dedup.remove_repeated_lines(odd_documents))
    assert found[0].text is None and found[7].text == odd_texts[7] and found[8].text == ""
    passage = odd_texts[11].split("\n")[1]
    assert passage in found[11].text and not any(passage in found[i].text for i in range(12, 17))
    assert all(found[i].text == odd_texts[i].replace("\n" + passage, "") for i in range(12, 17))


def test_line_dedup_finds_moved_and_repeated_blocks(spark):
    """Made-up lines of 1 to 12 words in many orders, against comparing every document with all earlier ones."""
    rng = random.Random(3)
    pool = ["", *(" ".join(f"{c}{k}" for k in range(n)) for c, n in zip("abcdefghij", [1, 2, 3, 4, 4, 5, 6, 8, 11, 12]))]
    docs = [[rng.choice(pool) for _ in range(rng.randint(1, 7))] for _ in range(60)]
    blocks, want = set(), []
    for doc in docs:
        ranges = [(i, j) for i in range(len(doc)) for j in range(i + 1, len(doc) + 1) if len(" ".join(doc[i:j]).split()) >= 10]
        gone = {k for i, j in ranges if tuple(doc[i:j]) in blocks for k in range(i, j)}
        want.append(("\n".join(line for k, line in enumerate(doc) if k not in gone), len(gone)))
        blocks |= {tuple(doc[i:j]) for i, j in ranges}
    df = spark.createDataFrame([(i, "\n".join(doc)) for i, doc in enumerate(docs)], "doc_id long, text string")
    found = by_id(line_dedup.remove_repeated_lines(df))
    assert [(found[i].text, found[i].n_removed) for i in range(len(docs))] == want


@pytest.mark.parametrize("a, b, pairs", [
    ([], [1], []), ([1, 2, 3], [1, 2, 3], [(0, 0), (1, 1), (2, 2)]), ([1, 2, 3, 4], [9, 2, 3, 8], [(1, 1), (2, 2)]),
    ([1, 2, 9, 9, 3], [0, 1, 9, 2, 3, 3], [(0, 1), (1, 3), (4, 5)]), ([1, 2], [2, 1], [(0, 1)]),
])
def test_patience_pairs(a, b, pairs):
    found = line_dedup.patience_pairs(a, b)
    assert all(a[i] == b[j] for i, j in found) and len(found) == len(pairs)


def benchmark_hits(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return sorted((r.doc_id, r.item_id) for r in found.collect())


def made_up_text(rng, n):
    """Two of five words are among the 40 common ones."""
    return " ".join(f"w{rng.randrange(40 if rng.random() < 0.4 else 5000)}" for _ in range(n))


def test_long_benchmark_items_are_found(spark):
    """Made-up items of 20 to 900 words, each copied into one document."""
    rng = random.Random(8)
    items = [made_up_text(rng, n) for n in (20, 60, 65, 130, 200, 260, 400, 900)]
    texts = [f"{made_up_text(rng, 37 + k)} {item} {made_up_text(rng, 50)}" for k, item in enumerate(items)]
    texts += [made_up_text(rng, 400) for _ in range(100)]
    assert benchmark_hits(spark, texts, items) == [(k, k) for k in range(len(items))]


def test_copies_do_not_hide_a_benchmark_item(spark):
    """Made-up items, one in a third of all documents as it is and one with every fifth word changed."""
    rng = random.Random(9)
    items = [made_up_text(rng, 40) for _ in range(12)]
    changed = " ".join("other" if k % 5 == 2 else word for k, word in enumerate(items[1].split()))
    texts = [" ".join([made_up_text(rng, 60 + k % 16), ["", items[0], changed][k % 3], made_up_text(rng, 60)]) for k in range(300)]
    assert benchmark_hits(spark, texts, items) == [(k, k % 3 - 1) for k in range(300) if k % 3]
    few = [f"{made_up_text(rng, 30)} {items[2]}" for _ in range(4)] + [made_up_text(rng, 100) for _ in range(10)]
    assert benchmark_hits(spark, few, items) == [(k, 2) for k in range(4)]


def test_reordered_benchmark_items_are_found(spark):
    """Made-up items with their halves or sentences exchanged, or every third word replaced; the last text only has common words."""
    rng = random.Random(10)
    items = [". ".join(made_up_text(rng, 12) for _ in range(4)) for _ in range(5)]
    words = [item.split() for item in items]
    changed = [
        " ".join(words[0][24:] + words[0][:24]), ". ".join(items[1].split(". ")[k] for k in (2, 0, 3, 1)),
        " ".join("other" if k % 3 == 1 else word for k, word in enumerate(words[2])), items[3][::-1], " ".join(sorted(words[4])[:20]),
    ]
    texts = [f"{made_up_text(rng, 50)} {text} {made_up_text(rng, 50)}" for text in changed]
    assert benchmark_hits(spark, texts, items) == [(0, 0), (1, 1), (2, 2)]


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def test_pseudonyms(spark):
    """Invented numbers: format, validity and links stay, the values don't."""
    texts = [
        "card 4111 1111 1111 1111, again 4111111111111111", "on 2024-02-29 and 2024-02-30", "from 10.0.0.1 or 999.1.1.1",
        "call +1 (578) 555-6437 or 578-555-6437", "a.b@example.com", None, "", "no 1234567890123456 card", "card 4111111111111111 from 10.0.0.1",
    ]
    out = [r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    spaced, plain = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}), again (\d{16})", out[0]).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111" and luhn(plain)
    assert re.fullmatch(r"on \d{4}-\d\d-\d\d and 2024-02-30", out[1]) and "2024-02-29" not in out[1]
    assert out[2].endswith(" or 999.1.1.1") and "10.0.0.1" not in out[2]
    a, b = re.fullmatch(r"call \+1 \((\d{3}\) \d{3}-\d{4}) or (\d{3}-\d{3}-\d{4})", out[3]).groups()
    assert a.replace(") ", "-") == b != "578-555-6437"
    assert "a.b@" not in out[4] and out[5:8] == texts[5:8] and plain in out[8]


def test_page_text(spark):
    """A made-up page with everything that is not its article."""
    html = """<html><head><title>T</title><script>var a='<p>x</p>'</script></head><body><nav><a href=/>Home</a></nav>
      <header><p>Site name</p></header><div class="cookie-notice">We use cookies on this site, please accept them all now.</div>
      <article><h1>Fish &amp; chips</h1><p>First   paragraph of the <a href=/x>article</a> text.<p>Yes.</p><form><label>Mail</label></form>
      <div class="comments"><p>A reader says a lot of things about the article here.</p></div></article>
      <aside>More to read</aside><footer>&copy; Site</footer>"""
    df = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    texts = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(df).collect()}
    want = "Fish & chips\n\nFirst paragraph of the article text.\n\nYes."
    assert texts == {1: (want, len(want)), 2: ("", 0), 3: ("", 0)}


def test_pseudonyms_of_other_dates_and_countries(spark):
    """Invented values in other formats: day and month orders, and telephone numbers with a country code."""
    days = [datetime.date(1985, 3, 14) + datetime.timedelta(k * 5) for k in range(400)]
    shapes = {
        "%d.%m.%Y": days, "%m/%d/%Y": days, "%d/%m/%Y": [d for d in days if d.day > 12], "%Y/%m/%d": days, "%d-%m-%Y": days,
    }
    dates = [(shape, day.strftime(shape)) for shape, own in shapes.items() for day in own]
    others = ["3/4/1985", "+49 30 1234567", "+49 (0)30 1234567", "0044 20 7946 0958", "+15785556437", "578-555-6437", "31.02.1985", "1.2.3", "+12"]
    texts = [f"on {value}." for value in [v for _, v in dates] + others]
    found = by_id(pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k"))
    out = [found[i].text[3:-1] for i in range(len(texts))]
    for (shape, value), new in zip(dates, out):
        assert datetime.datetime.strptime(new, shape).strftime(shape) == new, (value, new)
    assert sum(a == b for (_, a), b in zip(dates, out)) <= 2 and len(set(out[: len(dates)])) == len({v for _, v in dates})
    short, german, bracket, british, plain, spaced, *same = out[len(dates) :]
    assert re.fullmatch(r"\d\d?/\d\d?/\d{4}", short) and short != "3/4/1985"
    assert re.fullmatch(r"\+49 \d\d \d{7}", german) and german != "+49 30 1234567" and bracket == german.replace("+49 ", "+49 (0)")
    assert re.fullmatch(r"0044 \d\d \d{4} \d{4}", british) and british != "0044 20 7946 0958"
    assert plain == "+1" + spaced.replace("-", "") != "+15785556437" and same == others[6:]


LINKS = "<ul><li><a href=/a>Share</a></li><li><a href=/b>More stories</a></li></ul>"
PARAGRAPHS = [
    "The ferry left the harbour at noon with forty people and two dogs on board.",
    "It came back in the evening, after a long day on calm water, with all of them tired and content.",
]


@pytest.mark.parametrize("after", ["", LINKS, f"<footer>{LINKS}</footer>", "<footer>&copy; Site</footer>"])
@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("<main>", "</main>"), ("<div>", "</div>")])
def test_last_paragraph_stays(start, end, after):
    """Made-up pages whose article ends the page, or stands before plain text or links."""
    for count in (1, 2):
        body = "".join(f"<p>{p}</p>" for p in PARAGRAPHS[:count])
        html = f"<body><nav>{LINKS}</nav>{start}<h1>Harbour news</h1>{body}{end}{after}</body>"
        assert html_text.main_text(html) == "\n\n".join(["Harbour news", *PARAGRAPHS[:count]])


def test_paragraph_before_links_inside_an_article_stays():
    text = html_text.main_text(f"<article><p>{PARAGRAPHS[0]}</p>{LINKS}<p>{PARAGRAPHS[1]}</p><p>Yes.</p></article>{LINKS}")
    assert text.startswith(PARAGRAPHS[0]) and text.endswith(f"{PARAGRAPHS[1]}\n\nYes.")


def test_empty_tables(no_documents, tokenizer_path):
    for result in (
        quality.quality_verdicts(no_documents), ngram_join.similar_documents(no_documents), line_dedup.remove_repeated_lines(no_documents),
        repeated_substrings.remove_repeated_substrings(no_documents), sentencepiece_bpe.token_digests(no_documents, tokenizer_path),
        pseudonyms.pseudonymise(no_documents, "k"),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("start, end", [
    ('<body class="has-sidebar">', "</body>"), ('<body class="single-post comments-open">', "</body>"),
    ('<div class="content-with-sidebar">', "</div>"), ('<div id="page" class="no-ads">', "</div>"), ('<form id="aspnetForm">', "</form>"),
])
def test_article_inside_a_page_wrapper_stays(start, end):
    long, short = "word " * 60, "A short line between two long ones"
    article = f'<h1 id="related-work">Related work</h1><p>{long}</p><p class="share-price">{short}</p><p>{long}</p>'
    page = f'{start}<div class="cookie-notice">{long}</div><article>{article}</article><div class="commentList"><p>{long}</p></div>{end}'
    assert html_text.main_text(page) == "\n\n".join(["Related work", long.strip(), short, long.strip()])
    assert html_text.main_text(f"{start}<p>{long}</p><p>{long}</p>{end}") == "\n\n".join([long.strip()] * 2)


def test_unclosed_tags_take_time_in_proportion():
    def seconds(n):
        page = "<b>x" * n + "</i>" * n + "<p>" * n
        before = time.process_time()
        html_text.main_text(page)
        return time.process_time() - before

    seconds(1000)
    assert seconds(40_000) < 30 * seconds(4000)


def test_tokens_of_words_with_equal_hashes(tokenizer_path):
    """The Thue-Morse word and its complement have equal polynomial hashes modulo 2**64, whatever the base."""
    word = "a"
    while len(word) < 4096:
        word += word.translate(str.maketrans("ab", "ba"))
    texts = [word, word.translate(str.maketrans("ab", "ba"))]
    with open(tokenizer_path, "rb") as f:
        found = sentencepiece_bpe.BpeModel(f.read()).encode(texts)
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == library.encode(texts, add_bos=True, add_eos=True)


def test_unbroken_texts_take_time_in_proportion(tokenizer_path):
    with open(tokenizer_path, "rb") as f:
        model = sentencepiece_bpe.BpeModel(f.read())

    def seconds(n):
        before = time.process_time()
        model.encode(["ab" * n])
        return time.process_time() - before

    seconds(1000)
    assert seconds(200_000) < 30 * seconds(20_000)
