"""Operators made of column functions only, each against plain Python."""

import re

from pyspark.sql import functions as F

from fleetreport.llm import decontamination, preference_chat, url_rules
from fleetreport.llm.queries import URL_RULES

WORDS = [f"w{i}" for i in range(200)]


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_leaked_items_equal_a_comparison_of_all_pairs(spark):
    item = " ".join(WORDS[:30])
    items = [(1, item), (2, " ".join(WORDS[50:55])), (3, "too short"), (4, None), (5, item), (6, "É à, la carte: DU jour!"), (None, item), (7, "")]
    docs = [
        (1, " ".join(WORDS)), (2, item.upper().replace(" ", ",\n")), (3, " ".join(WORDS[3:30])), (4, " ".join(WORDS[:20])), (5, None), (6, ""),
        (7, "x é À la -- carte du jour"), (8, "w50 w51 w52 w53 w540"), (9, " ".join(["filler"] * 30_000 + WORDS[:30])), (2, "other text"), (None, item),
        (10, " ".join(WORDS[:26] + ["x"] + WORDS[26:30])),
    ]
    found = decontamination.leaked_items(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int"),
        spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string"),
    )
    wanted = set()
    for doc, text in docs:
        for item_id, own in items:
            if doc is not None and item_id is not None and shingles(own) and len(shingles(own) & shingles(text)) >= 0.8 * len(shingles(own)):
                wanted.add((doc, item_id))
    rows = [(r.doc_id, r.item_id) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == wanted and (3, 1) in wanted and (4, 1) not in wanted


def test_no_documents_or_no_items(spark):
    some, none = spark.createDataFrame([(1, " ".join(WORDS))], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = lambda df: df.withColumnRenamed("doc_id", "item_id")
    assert decontamination.leaked_items(some, items(none)).count() == 0
    assert decontamination.leaked_items(none, items(some)).count() == 0


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [
        (len(rule), rule, verdict)
        for verdict, rule in URL_RULES
        if (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0])) and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, *(max(fits)[1:] if fits else (None, None))


# Made-up addresses.
ADDRESSES = [
    None, "", "no address", "http://", "://", "HTTPS://Example.ORG/en/12?x=/es/", "http://example.org/es/a", "http://a.example.org", "http://notexample.org/es/1",
    "http://org/", "http://x.com/fr/1#a", "http://x.com/de/", "http://x.com/de", "http://x.com?u=http://y.org/", "http://é.COM/fr/\nb", "http://com/fr/", "a://b://c/d",
    "http://x.net/" + "a/" * 20_000,
]


def test_hosts_paths_and_given_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(ADDRESSES)] + [(5, ADDRESSES[5], "x")], "page_id long, url string, host string")
    labels = url_rules.labels_from_rules(pages, URL_RULES)
    rows = url_rules.judge_urls(pages, labels, URL_RULES).collect()
    assert len(rows) == len(pages.collect())
    for row in rows:
        host, path, rule, verdict = plain_verdict(ADDRESSES[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule), ADDRESSES[row.page_id]
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_mined_rules_block_what_was_blocked(spark):
    urls = [(i, f"http://site{i % 7}.net/{'casino' if i % 3 == 0 else 'news'}/{i}") for i in range(300)]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    labels = pages.where("page_id < 200").select("page_id", F.col("url").contains("casino").alias("blocked"))
    rows = url_rules.judge_urls(pages, labels.union(labels.limit(1)), []).collect()
    assert all((r.verdict == "block") == ("casino" in r.path) for r in rows) and len(rows) == 300
    none = url_rules.judge_urls(pages, labels.limit(0), [])
    assert none.where("verdict = 'block'").count() == 0


def test_url_rules_on_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_rules.judge_urls(pages, url_rules.labels_from_rules(pages, URL_RULES), URL_RULES).count() == 0


# Made-up conversations.
CHOSEN = {
    1: [("user", "Hi"), ("assistant", "Hello"), ("user", "2+2?"), ("assistant", "4")],
    2: [("user", "Hi"), ("assistant", "Hello")],
    3: [("system", None), ("user", "é🙂"), ("assistant", "")],
    4: [("user", "only chosen")],
    5: [(None, "A"), ("assistant", "B")],
}
REJECTED = {
    1: [("user", "Hi"), ("assistant", "Hello"), ("user", "2+2?"), ("assistant", "5"), ("user", "No")],
    2: [("user", "Hi"), ("assistant", "Hello")],
    3: [("system", None), ("user", "é🙂"), ("assistant", "x" * 100_000)],
    5: [("user", "A")],
    6: [("user", "only rejected")],
}


def render(turns):
    return "".join(f"<|{role or ''}|>\n{text or ''}<|end|>\n" for role, text in turns)


def test_preferences_share_their_longest_common_beginning(spark):
    schema = "conv_id long, turn int, role string, text string, prompt string"
    frames = [
        spark.createDataFrame([(c, i, r, t, "x") for c, turns in side.items() for i, (r, t) in enumerate(turns)] + [(1, 0, "user", "Hi", "x"), (None, 0, "user", "a", "x"), (7, None, "user", "a", "x")], schema)
        for side in (CHOSEN, REJECTED)
    ]
    rows = {r.conv_id: r for r in preference_chat.format_preferences(*frames).collect()}
    assert rows.keys() == CHOSEN.keys() & REJECTED.keys()
    for conv, row in rows.items():
        chosen, rejected = CHOSEN[conv], REJECTED[conv]
        shared = next((i for i, (a, b) in enumerate(zip(chosen, rejected)) if a != b), min(len(chosen), len(rejected)))
        assert (row.prompt_turns, row.prompt) == (shared, render(chosen[:shared]))
        for text, spans, turns in ((row.chosen, row.chosen_spans, chosen), (row.rejected, row.rejected_spans, rejected)):
            assert text == render(turns[shared:])
            # Spans count characters as Spark does.
            assert [text[s.begin : s.end] for s in spans] == [t for r, t in turns[shared:] if r == "assistant"]


def test_preferences_without_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert preference_chat.format_preferences(none, none).count() == 0
