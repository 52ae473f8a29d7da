"""Personal data, benchmark passages, quality rules and page texts against brute force and planted cases."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest

from mealmetrics.llm import quality
from mealmetrics.llm import contamination
from mealmetrics.llm.contamination import contaminated_documents
from mealmetrics.llm.decision_list import learn_rules
from mealmetrics.llm.page_text import extract_pages, main_text
from mealmetrics.llm.personal_data import personal_data, personal_spans, sanitise
from mealmetrics.llm.quality import COUNTS, judge_quality
from tests.llm.documents import odd_rows, prose, table
from tests.llm.test_duplicates import BLANKS, lowered, words

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    values = [int(d) for d in digits][::-1]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(part) <= 255 for part in text.split(".")),
        "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def test_personal_data_by_its_form():
    # addresses and numbers put together at random for this test
    pieces = ["1", "23", "255", ".", "-", " ", "+", "(", ")", "a", "@", "b.c", "é", "4111111111111111", "300"]
    rnd = random.Random(5)
    for _ in range(20_000):
        text = "".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 14)))
        expected = [(k, *m.span()) for k, form in FORMS.items() for m in re.finditer(form, text) if valid(k, m[0])]
        assert personal_spans(text) == expected


def test_words_that_disclose_an_address_are_marked_and_taken_out(spark):
    rnd = random.Random(6)
    rows = odd_rows()
    # an invented person whose name stands by the same invented address in several texts
    rows += [(100 + i, f"{prose(rnd, 30)} Quillfeather q.f@mail.example {prose(rnd, 30)}") for i in range(6)]
    docs = table(spark, rows)
    found = personal_data(docs)
    got = {r.doc_id: r for r in found.collect()}
    cleaned = {r.doc_id: r.text for r in sanitise(docs, found).collect()}
    for doc, text in rows[-6:]:
        marked = {text[s.start : s.end]: s.kind for s in got[doc].spans}
        assert marked["q.f@mail.example"] == "email" and marked["Quillfeather"] == "term"
        assert "q.f" not in cleaned[doc] and "Quill" not in cleaned[doc] and "[email]" in cleaned[doc]
    assert all(got[doc].spans == [] and cleaned[doc] == text for doc, text in rows[:40])
    assert cleaned[50] is None and len(found.collect()) == len(rows)
    assert personal_data(table(spark, [])).collect() == []


def test_disclosing_words_are_marked_far_from_the_address_too(spark):
    rnd = random.Random(6)
    # an invented person with an invented address; two texts have the name far from it or without it
    near = [(100 + i, f"{prose(rnd, 30)} Quillfeather q.f@mail.example {prose(rnd, 30)}") for i in range(6)]
    far = [(200, f"{near[0][1]} {prose(rnd, 60)} é QUILLFEATHER's end"), (201, f"{prose(rnd, 30)} quillfeather")]
    docs = table(spark, [(i, prose(rnd, 40)) for i in range(90)] + near + far)
    found = personal_data(docs)
    spans = {r.doc_id: r.spans for r in found.collect()}
    for doc, text in near + far:
        marked = [(s.start, s.end) for s in spans[doc] if s.kind == "term"]
        assert {m.span() for m in re.finditer("quillfeather", text, re.I)} <= set(marked) and len(marked) == len(set(marked))
    assert not any("quill" in r.text.lower() for r in sanitise(docs, found).collect())


def test_many_addresses_in_one_text(spark):
    # 40,000 invented addresses
    text = " ".join(f"user{i} u{i}@mail.example" for i in range(40_000))
    began = time.monotonic()
    assert [len(r.spans) for r in personal_data(table(spark, [(1, text)])).collect()] == [40_000]
    assert time.monotonic() - began < 40


range_of_words = [f"t{i}" for i in range(25)]


def letters(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered(text))


def test_benchmark_windows_in_documents(spark, monkeypatch):
    rnd = random.Random(7)
    items = [(i, prose(rnd, rnd.randint(8, 40), 60)) for i in range(12)] + [(20, "w1 w2"), (21, "Zebra!"), (22, ""), (23, None)]
    rows = odd_rows()
    for doc in range(100, 130):
        passage = (rnd.choice(items)[1] or "").split(" ")
        at = rnd.randint(0, len(passage))
        rows.append((doc, f"{prose(rnd, 9)} {', '.join(passage[at : at + rnd.randint(5, 20)]).upper()} zebra {prose(rnd, 9)}"))
    windows = {}
    for item, text in items:
        own = letters(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(str(item))
    expected = Counter()
    for doc, text in rows:
        own, hit, found = letters(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(own[i : i + size])]
        expected[doc, len(own), len(hit), ",".join(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = contaminated_documents(table(spark, rows), benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"])) for r in got) == expected
    monkeypatch.setattr(contamination, "WINDOWS_AT_ONCE", 50)
    monkeypatch.setattr(contamination, "PLACES_AT_ONCE", 100)
    assert sorted(map(str, contaminated_documents(table(spark, rows), benchmark).collect())) == sorted(map(str, got))
    assert contaminated_documents(table(spark, []), benchmark).collect() == []
    assert all(r.n_hit == 0 for r in contaminated_documents(table(spark, rows), benchmark.limit(0)).collect())


def test_benchmark_words_close_together(spark):
    rnd = random.Random(3)
    items = [(i, " ".join(rnd.sample(range_of_words, rnd.randint(2, 9)))) for i in range(30)]
    rows = [(doc, " ".join(rnd.choices(range_of_words, k=rnd.randint(0, 60)))) for doc in range(80)] + [(None, None)]
    frequency = Counter(w for _, text in rows for w in letters(text))
    expected = {}
    for doc, text in rows:
        own, near = letters(text), set()
        for item, wanted in items:
            # one window per item; of equally frequent words the operator may take either as the rarest
            wanted = wanted.split(" ")
            least = min(frequency[w] for w in wanted)
            found = {
                rarest: any(w == rarest and set(wanted) <= set(own[max(0, i - 9) : i + 10]) for i, w in enumerate(own))
                for rarest in wanted if frequency[rarest] == least
            }
            if len(found) == 1 and True in found.values():
                near.add(str(item))
            elif len(found) > 1:
                near.add(("either", str(item)))
        expected[doc] = near
    got = contaminated_documents(table(spark, rows), spark.createDataFrame(items, "item_id int, text string")).collect()
    seen = 0
    for r in got:
        ties = {i[1] for i in expected[r.doc_id] if isinstance(i, tuple)}
        sure = {i for i in expected[r.doc_id] if isinstance(i, str)}
        assert {*r["items"], *r.near_items} - ties == sure
        seen += len(r.near_items)
    assert seen > 20


def statistics(text):
    own = words(text)
    passages = [tuple(own[i : i + 8]) for i in range(len(own) - 7)]
    counts = Counter(passages)
    repeated = {j for i, p in enumerate(passages) if counts[p] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(f"[^{BLANKS}]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_statistics_and_learned_rules(spark):
    rnd = random.Random(9)
    rows = odd_rows() + [(200, "a b c d e f g h i j k l m n o p q r s t " * 3)]
    good = {300 + i: prose(rnd, 60, 4_000) for i in range(150)}
    junk = {500 + i: prose(rnd, 60, 4_000).replace(" ", "## ") for i in range(150)}
    rows += [*good.items(), *junk.items()]
    labelled = [(doc, int(doc < 500), 0) for doc in [*good, *junk] if doc % 3] + [(999, 0, 0), (None, 0, 0), (301, None, 0)]
    labels = spark.createDataFrame(labelled, "doc_id bigint, quality int, toxic int")
    got = judge_quality(table(spark, rows), labels).collect()
    assert Counter((r.doc_id, *(r["__statistics"][c] for c in COUNTS)) for r in got) == Counter(
        (doc, *statistics(text)) for doc, text in rows
    )
    verdicts = {r.doc_id: r["__kept"] for r in got}
    held_out = [doc for doc in [*good, *junk] if doc % 3 == 0]
    assert sum(verdicts[doc] == (doc < 500) for doc in held_out) >= 0.95 * len(held_out)
    assert not verdicts[200] and not verdicts[50]
    judged = judge_quality(table(spark, rows), labels.limit(0)).where("__kept").collect()
    assert {r.doc_id for r in judged} >= {*good, *junk}
    assert judge_quality(table(spark, []), labels).collect() == []


def test_rules_are_learned_from_one_document_for_each_label(spark, monkeypatch):
    rnd = random.Random(3)
    learned_from = []
    monkeypatch.setattr(quality, "learn_rules", lambda rows: learned_from.extend(rows) or [])
    docs = table(spark, [(7, prose(rnd, 60, 4_000)) for _ in range(200)] + [(8, prose(rnd, 60, 4_000))])
    labels = spark.createDataFrame([(7, 0), (7, 0), (8, 1)], "doc_id bigint, quality int")
    assert judge_quality(docs, labels).count() == 201
    assert sorted(low for _, low in learned_from) == [False, True]


def test_rules_need_both_kinds_of_rows():
    assert learn_rules([]) == [] and learn_rules([({"x": 1.0}, True)] * 50) == []
    assert learn_rules([({"x": 1.0}, i % 2 == 0) for i in range(90)]) == []


PAGE = """<html><body class="has-sidebar"><header><a href=/>Site</a></header><div class="cookie-notice">We use cookies</div>
<div id="content"><div class="post"><h1>Title &amp; more</h1><p>First, para <a href=x>link</a> text   here, with commas,
and words enough to matter.<script>var x = "<p>no</p>"</script> Still here.</p><div class=quote>A text block that is long
enough, too.</div><ul><li>one<li>two</ul><p>Last.</div><div class="comments"><p>Nice, very nice, article, thank you so much
for it, all of you.</p></div></div><div class=sidebar><ul><li><a href=1>aaa</a></ul></div><form><p>Subscribe</p></form></body>"""


@pytest.mark.parametrize(
    "html, text",
    [
        (PAGE, "Title & more\nFirst, para link text here, with commas, and words enough to matter. Still here.\n"
               "A text block that is long enough, too.\none\ntwo\nLast."),
        ("<nav><a>Home</a></nav><article><header><h1>T</h1></header><p><b>One.<br></article><footer>f</footer>", "T\nOne."),
        ("<article><h1>T</h1><section><p>a, b</p></section><section><p>c</p></section></article>", "T\na, b\nc"),
        ("just text", "just text"), ("<p>a<p>b", "a\nb"), ("<nav>only</nav>", ""), ("", ""), (None, ""), ("<", "<"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


ARTICLE = "<h1>Title</h1><p>First, a paragraph with words enough, and commas, to matter.</p><p>Second, and last, one.</p>"
ARTICLE_TEXT = "Title\nFirst, a paragraph with words enough, and commas, to matter.\nSecond, and last, one."
COMMENTS = "<div class=comments>" + "<article><p>Nice, very nice, thank you, all of you, so much.</p></article>" * 9 + "</div>"


@pytest.mark.parametrize(
    "html",
    [
        f"<form><label>Find</label><input><select><option>x</select><div>{ARTICLE}</div><button>Go</button></form>",
        f"<form><nav>Menu</nav><article>{ARTICLE}</article><div class=sidebar><p>Aside</p></div></form>",
        f"<div class='elementor-widget'><article>{ARTICLE}</article></div><form><p>Subscribe</p></form>",
        f"<div class=widget>{ARTICLE}</div><div class=cookie><p>We use cookies, many, many, many, many, many, many.</p></div>",
        "<div>" + "".join(f"<div class=widget>{p}</div>" for p in re.findall("<(?:h1|p)>.*?</(?:h1|p)>", ARTICLE)) + "</div>",
        f"<div id=comments-open><main>{ARTICLE}</main></div>",
        f"<form><div>{ARTICLE}</div>{COMMENTS}</form>",
        f"<article>{ARTICLE}</article>{COMMENTS}",
        f"<article><div class=widget>{ARTICLE}</div></article><div class=ad>{'An advert, and a long one. ' * 30}</div>",
    ],
)
def test_an_article_inside_a_form_or_a_named_container_stays(html):
    assert main_text(f"<html><body>{html}</body></html>") == ARTICLE_TEXT


def test_short_last_sections_and_marked_inline_text_stay():
    long = "A paragraph with a good deal to say, and a comma or two, on the matter at hand. " * 3
    first = f"<div><h2>First</h2>{f'<p>{long}</p>' * 3}</div>"
    code = "<pre><code>x = 1 <span class='hljs-comment'># one</span></code></pre>"
    links = "<div><a href='/a'>Elsewhere</a> <a href='/b'>More of that</a></div>"
    text = main_text(f"<body><div>Short words before</div>{first}<div><h2>Last</h2><p>The end.</p>{code}</div>{links}</body>")
    assert text.startswith("First\n") and text.endswith("Last\nThe end.\nx = 1 # one")


def test_pages_table(spark):
    rows = [(1, "u", PAGE, 5), (1, "u", PAGE, 5), (2, None, None, None)]
    got = extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")).collect()
    assert Counter(map(tuple, got)) == Counter((p, u, main_text(h), len(main_text(h))) for p, u, h, _ in rows)
    assert extract_pages(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []
