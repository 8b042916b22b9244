"""Operators that judge or change single texts. Names, numbers and insults are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from marginkit.llm import mixing, page_text, personal_data, text_quality, toxicity, url_filter
from marginkit.llm.tables import read


def table(spark, texts, **extra):
    names = "".join(f", {name} string" for name in extra)
    return spark.createDataFrame([(i, t, *extra.values()) for i, t in enumerate(texts)], f"doc_id long, text string{names}")


TEXTS = {
    "a.b@c.d@e.f g@h.ii_j@k.l": "email:0:7,email:12:18,email:18:24",
    "1.2.3.4.5.6.7.8 300.1.2.3 001.02.3.4": "ip:0:7,ip:8:15,ip:26:36",
    "4111 1111 1111 1111 é 4111-1111-1111-1112 +1 (980) 555-6268": "card:0:19,phone:42:59",
    "IBAN GB82 WEST 1234 5698 7654 32, GB82 WEST 1234 5698 7654 33": "iban:5:32",
    "number 123-45-6789": "",
    "ssn 123-45-6789": "ssn:4:15",
    "123-45-6789 (SSN)": "ssn:0:11",
    "é 123-45-6789 is my social security number": "ssn:2:13",
    "0123456789abcdef0123456789abcdef is the api key": "secret:0:32",
    "123-45-6789" + " and" * 10 + " ssn": "",
    "😀 x@y.zz": "email:2:8",
    "7 4111111111111111": "",
    "1 " * 30_000: "",
    "": "",
}


def test_spans(spark):
    rows = personal_data.span_report(table(spark, [*TEXTS, None], spans="clash")).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == [*TEXTS.values(), ""]
    assert (rows[0].n_email, rows[1].n_ip, rows[2].n_card, rows[2].n_phone) == (3, 3, 1, 1)


def test_redaction_keeps_the_rest(spark):
    docs = table(spark, ["mail x@y.zz now +1 (980) 555-6268.", "plain", None, ""], spans="kept")
    clean = personal_data.redacted(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == ["mail <EMAIL> now <PHONE>.", "plain", None, ""]


def targets_by_resharing(sizes: dict, weights: dict) -> dict:
    total, capped = float(sum(sizes.values())), {}
    while True:
        free = {s: weights[s] for s in sizes if s not in capped}
        left = total - sum(capped.values())
        shares = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: 3.0 * sizes[s] for s in free if shares[s] > 3 * sizes[s]}
        if not over:
            return capped | shares
        capped |= over


def test_longer_documents_are_drawn_more_often_as_planned(spark):
    docs = spark.createDataFrame(
        [(i, "w " * (4 if i % 2 else 64), "b" if i < 400 else "a") for i in range(600)], "doc_id long, text string, source string"
    ).cache()
    runs, drawn = 12, {4: 0, 64: 0}
    for seed in range(runs):
        for r in mixing.mix(docs, weights=(1, 1), seed=seed).filter("row.source = 'b'").collect():
            drawn[r["size"]] += r["copies"]
    plan = {r["length_class"]: r for r in mixing.plan_mix(docs, weights=(1, 1)).filter("source = 'b'").collect()}
    wanted = {4: plan[3]["copies"] + plan[3]["p"], 64: plan[7]["copies"] + plan[7]["p"]}
    assert wanted[64] == pytest.approx(wanted[4] * mixing.LENGTH_GAIN**4) and wanted[64] < 1
    for size, times in wanted.items():
        assert drawn[size] / (200 * runs) == pytest.approx(times, abs=0.05)


def test_mix_meets_the_targets_of_each_source(spark):
    sources = {"a": 20, "b": 400, "c": 900, "d": 10, None: 50}
    rows = [(n, " ".join(["w"] * (1 + n % 7)), s) for n, s in enumerate(s for s, k in sources.items() for _ in range(k))]
    rows += [(5000, None, "a"), (5001, "", "b"), (5001, "", "b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, copies int")
    names = ["a", "b", "c", "d", None]
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in names}
    wanted = targets_by_resharing(sizes, dict(zip(names, (5, 2, 1, 5, 2), strict=True)))
    source_of, taken = {i: s for i, _, s in rows}, dict.fromkeys(names, 0)
    found = mixing.mixed_sizes(docs).collect()
    for r in found:
        assert r.target == pytest.approx(wanted[source_of[r.doc_id]]) and r.taken <= 3 * r.size
        taken[source_of[r.doc_id]] += r.taken
    assert all(abs(taken[s] - wanted[s]) <= 4 for s in names)
    assert sorted(found) == sorted(mixing.mixed_sizes(docs.repartition(5)).collect())
    assert mixing.mixed_documents(docs).count() == sum(r.taken // r.size for r in found if r.size)
    assert mixing.mixed_sizes(docs.limit(0)).count() == 0


def held_out_share(found, labels, label) -> float:
    both = found.filter("held_out").join(labels.dropna().dropDuplicates(["doc_id"]), "doc_id").collect()
    return sum(r.predicted == r[label] for r in both) / len(both)


@pytest.mark.parametrize("judge, label, least", [(toxicity.judged, "toxic", 0.93), (text_quality.judged, "quality", 0.97)])
def test_held_out_accuracy(spark, data_root, judge, label, least):
    folder = str(data_root / "sf0.01")
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    assert held_out_share(judge(docs, labels), labels, label) >= least
    odd = judge(table(spark, [None, "", "word " * 50_000], toxic_score="clash"), labels.limit(0)).collect()
    assert len(odd) == 3 and all(0 <= r.score <= 1 for r in odd)


def test_disguised_words_are_restored(spark):
    words = ["idiot", "stupid", "loser", "pathetic", "the", "words", "class"]
    letters = toxicity.character_model(table(spark, [" ".join(words * 20)]))
    restorer = toxicity.Restorer(letters)
    for disguised, plain in {"1d10t": "idiot", "$tupid!": "stupid", "looooser": "loser", "p@th3tic": "pathetic", "i.d.i.o.t": "idiot", "class": "class"}.items():
        assert plain in restorer.words(f"you {disguised} there")


def test_words_in_long_disguises_are_restored(spark):
    words = ["you", "are", "an", "idiot", "and", "the", "class", "knows"]
    restorer = toxicity.Restorer(toxicity.character_model(table(spark, [" ".join(words * 20)])))
    assert {"you", "are", "an", "idiot"} <= restorer.words("y o u a r e a n i d i o t")
    assert {"idiot", "knows"} <= restorer.words(" ".join("theclassknows" * 8 + "youareanidiot" + "theclassknows" * 8))
    assert "idiot" in restorer.words("well idi" + "o" * 60 + "t there")
    assert "idiot" in restorer.words("the-class-knows-you-are-an-1d10t-and-the-class-knows")
    assert "ass" not in restorer.words("t h e c l a s s")


def test_url_rules_and_names(spark):
    urls = {
        "https://a.EXAMPLE.org/es/1": ("example.org/es/", "block"),
        "http://example.org/en/2?x=/en/1": ("org/", "allow"),
        "http://notorg/": (None, "allow"),
        "http://x.com/de/": ("com/de/", "block"),
        "http://freebetscasino.net/a": (None, "block"),
        "http://dailynews.net": (None, "allow"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id long, url string, html string, rule string")
    rows = url_filter.judged(pages).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows] == list(urls.values())
    assert (rows[0].host, rows[0].path) == ("a.example.org", "/es/1") and rows[6].host == rows[7].path == ""


def verdicts(spark, hosts, html=None):
    pages = spark.createDataFrame([(i, f"http://{h}.example.net/", html) for i, h in enumerate(hosts)], "page_id long, url string, html string")
    return {r.host.split(".")[0]: r.verdict for r in url_filter.judged(pages).collect()}


def test_words_of_the_page_text_stay_whole_in_names(spark):
    text = "<title>he</title><script>ads</script><p>" + "he thre " * 50 + "heads threads heads threads</p>"
    assert set(verdicts(spark, ["heads", "threads"], text).values()) == {"allow"}


def test_names_outside_the_examples_are_judged_by_kind(spark):
    unwanted = ["gamblers", "jackpots-palace", "steroid-corner", "roulettes-and-wagers", "escorts-abc"]
    wanted = ["gardeners-corner", "museums-abc", "librarys-and-castles"]
    names = f"{url_filter.BLOCKED_NAMES} {url_filter.ALLOWED_NAMES}".replace(",", " ").split()
    assert not {"gamblers", "jackpots", "steroid", "roulettes", "wagers", "escorts", "gardeners", "museums", "castles"} & set(names)
    assert verdicts(spark, unwanted + wanted) == dict.fromkeys(unwanted, "block") | dict.fromkeys(wanted, "allow")


def test_main_text_of_an_unseen_layout(spark):
    story = "The town opened its new bridge today after two years of work on both sides of the river."
    html = f"""<html><head><title>T</title><script>var a = "</p>";</script></head><body><div class="navbar"><a href=/>Home</a></div>
      <div class="cookie-banner">We use cookies</div><div id="content"><h1>Bridge &amp; river</h1><div class="article-body"><p>{story}
      <b>Really</b>.<p>Second&nbsp;part.</p></div></div><div class="comment-list"><p>{story}</p></div><footer>c</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", html, 5), (2, "u", None, 5), (3, None, "", 5), (4, "u", "<", 5)], "page_id long, url string, html string, n_chars int")
    texts = [r.text for r in page_text.main_text(pages).orderBy("page_id").collect()]
    assert texts == [f"Bridge & river\n\n{story} Really.\n\nSecond part.", "", "", ""]


BODY = "The harbour council met on Tuesday and agreed to rebuild the old pier before next winter begins."
NOISE = f"<p>{BODY.replace('harbour', 'other')}</p>"
LAYOUTS = {
    f"<h1>H</h1><p>{BODY}</p><p>Yes</p><div class=comments>{NOISE}</div>": ["H", BODY, "Yes"],
    f"<table><tr><td class=sidebar><a href=/>x</a></td><td class=content><p>{BODY}</p><p>{BODY}</p></td></tr></table>": [BODY, BODY],
    f"<header><a href=/>Site</a></header><nav><a href=/>n</a></nav><article><h1>H</h1><ul><li>one</li><li>two</li></ul><pre>x  y</pre>"
    f"<p>{BODY}</p></article><aside>{NOISE}</aside><section id=comments><article class=comment>{NOISE}</article></section>": ["H", "one", "two", "x y", BODY],
    f"<article><div class=ad>Buy</div><p>{BODY}</p><aside>more</aside><form><p>Sign up</p><input></form><div class=comments>{NOISE}</div></article>": [BODY],
    f"<div id=wrap><div class=site-nav><ul><li>Home</li></ul></div><div class=blog-post><h2>T</h2><p>{BODY}</p><p>z</p></div>"
    f"<ol class=commentlist><li>{NOISE}</li></ol><div class=advertisement>{NOISE}</div></div>": ["T", BODY, "z"],
    "<nav><a href=/>x</a></nav><article><h1>A</h1><p>b</p></article><footer>f</footer>": ["A", "b"],
    "<article><h1>Many</h1>" + f"<p>{BODY}</p>" * 3000 + "</article>": ["Many"] + [BODY] * 3000,
}


def test_main_text_of_common_layouts():
    model = page_text.train()
    for html, blocks in LAYOUTS.items():
        assert model.text(f"<html><body>{html}</body></html>") == "\n\n".join(blocks)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The kinds that need no context, found by a scan with Python's own patterns."""
    found = []

    def keep(kind: str, pattern: str, valid) -> None:
        found.extend((kind, m.start(), m.end()) for m in re.finditer(pattern, text) if valid(re.sub("[^0-9]", "", m[0]), m[0]))

    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    keep("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda digits, match: True)
    keep("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda digits, match: all(int(x) <= 255 for x in match.split(".")))
    keep("card", r"[0-9]([\x20-]?[0-9])+", lambda digits, match: luhn(digits))
    keep("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda digits, match: 8 <= len(digits) <= 15)
    return found


def test_base_kinds_are_those_of_a_plain_scan(spark):
    # Made-up fragments, thrown together so that numbers, signs and addresses touch each other.
    pieces = ["4111 1111 1111 1111", "4111111111111111", "4242-4242-4242-4242", "+49 30 1234567", "+1(555)010-9999", "10.0.0.1", "256.1.1.1", "1.2.3.4.5.6.7.8", "a.b@c-d.org", "x@y", "@z.com", " ", " ", "-", ".", "7", "\U0001f600", "\n", "+"]
    draw = random.Random(11)
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(12))) for _ in range(1500)]
    texts.append(" ".join(f"m{i}@example.org 10.0.{i % 300}.1" for i in range(700)))
    rows = personal_data.span_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        expected = plain_spans(texts[row.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), texts[row.doc_id]
        assert row.n_email == sum(kind == "email" for kind, _, _ in expected)


def test_an_account_number_ends_before_the_next_word(spark):
    # Made-up sentences around the registry's example numbers.
    texts = ["BE68539007547034 EUR", "to BE68 5390 0754 7034 EUR", "DE89370400440532013000 Bank", "BE68539007547035 EUR"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in personal_data.redacted(docs).orderBy("doc_id").collect()] == ["<IBAN> EUR", "to <IBAN> EUR", "<IBAN> Bank", texts[3]]


def test_many_spans_are_all_redacted(spark):
    text = " ".join(f"m{i}@example.org x" for i in range(1000))
    docs = spark.createDataFrame([(text,)], "text string")
    assert personal_data.redacted(docs).first().text == " ".join(["<EMAIL> x"] * 1000)


def test_quotes_in_tags_hide_no_text():
    # Made-up pages with stray quotes and apostrophes in their tags.
    body = "This paragraph is long enough to be read as part of the main text, isn't it?"
    model = page_text.train()
    for tag in ("<p title='it's here'>", '<p class="a"">', "<p data-x = 'a>b'>", "<p title=\"never closed>", "<p it's>", "<p a=b' c=\"d\">"):
        html = f"<html><body><article><p>{body}</p>{tag}{body}</p><p>{body} It's the end.</p></article></body></html>"
        assert model.text(html) == f"{body}\n\n{body}\n\n{body} It's the end.", tag
