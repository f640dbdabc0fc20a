"""Tokens, chats, URLs, archives and pages: exact round trips and hand-made cases. All texts here are made up for the tests."""

from __future__ import annotations

import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from tripmart.llm import byte_bpe, chat, html_text, jobs, url_filter, warc

TEXTS = [None, "", " ", "it's  we'll'S\n\n x ", "a" * 20_000, "ab" * 3000 + " zz", "日本語 é́ 🎉🎉 ½ Ⅷ ١٢٣", "\x1c\x1d\x85 ​ 　x", "<|endoftext|> é è", "naïve Straße"]


def test_tokens_equal_the_public_encoder_and_decode_to_the_text(spark):
    ranks = byte_bpe.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    encoder = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(t, "clash") for t in TEXTS], "text string, ids string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    for row in rows:
        assert row["ids"] == encoder.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    once = byte_bpe.round_trip(docs, ranks).collect()
    assert sorted(map(repr, once)) == sorted(map(repr, rows))
    assert byte_bpe.decode(spark.createDataFrame([(None,), ([],)], "ids array<int>"), ranks).where("decoded = X''").count() == 2


def test_layouts_give_the_same_turns(spark):
    same = ['{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}], "id": 7}',
            '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}',
            '{"prompt": "hi", "response": "yo"}', '{"prompt": "hi", "completion": "yo"}', '{"question": "hi", "answer": "yo"}', '{"instruction": "hi", "output": "yo"}']
    others = [None, "", "{broken", '{"title": "x"}']
    rows = chat.turns(spark.createDataFrame([(r,) for r in same + others], "record string")).collect()
    assert [[tuple(t) for t in r["turns"]] for r in rows[:6]] == [[("user", "hi"), ("assistant", "yo")]] * 6
    assert all(r["turns"] is None for r in rows[6:])


def test_formatted_turns_read_back(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant\nx", "<\\|im_end|>", "<\\\\|", "", None, "plain\ntext <| |>"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(None, None, None, None), (2, 0, "assistant", "a"), (2, 0, "assistant", "a")]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat.formatted(chat.turns(chat.records(given)))
    trained = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: chat.unescaped(s["text"]))
    back = {r["conv_id"]: r for r in done.select("conv_id", chat.read_back(F.col("formatted")).alias("turns"), trained.alias("trained")).collect()}
    assert [t["text"] for t in back[1]["turns"]] == [t or "" for t in texts]
    assert back[1]["trained"] == [t or "" for t in texts[1::2]] and back[2]["trained"] == ["a", "a"] and len(back[None]["turns"]) == 1


@pytest.mark.parametrize("record", [
    # The conversations are made up for this test.
    '{"prompt": "a", "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}',
    '{"question": "a", "conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}',
    '{"instruction": "a", "response": "b"}', '{"question": "a", "response": "b"}'])
def test_records_with_fields_of_two_layouts_keep_their_turns(spark, record):
    row = chat.turns(spark.createDataFrame([(record,)], "record string")).first()
    assert [tuple(t) for t in row["turns"]] == [("user", "a"), ("assistant", "b")]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://WWW.Example.com/en/x?q=1", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://a.net/es", "a.net", "/es", None, "allow"),
    ("http://casino.org/", "casino.org", "/", None, "block"),
    ("http://casinos.org/free-house", "casinos.org", "/free-house", None, "allow"),
    ("http://free-bets.org#x", "free-bets.org", "", None, "block"),
    ("no scheme", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow")])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    row = url_filter.judge(spark.createDataFrame([(url, "clash")], "url string, verdict string"), jobs.URL_RULES).first()
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict)


def test_archives_give_back_pages_of_any_length(spark, scratch):
    long = "é<p>WARC/1.1\r\n\r\n" * 20_000
    pages = [(5, "http://a", long), (3, "http://b", long), (4, None, None), (9, "x\r\ny", ""), (None, "c", "alone"), (7, "d", "0\r\n\r\n")]
    warc.write(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives")
    rows = {r["page_id"]: r for r in warc.read(spark, f"{scratch}/archives").collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in rows.items()} == {
        5: ("revisit", 3), 3: ("response", None), 4: ("response", None), 9: ("revisit", 4), None: ("response", None), 7: ("response", None)}
    assert bytes(rows[3]["payload"]).decode() == long and rows[5]["payload_bytes"] == rows[3]["payload_bytes"] == len(long.encode())
    assert rows[5]["payload_digest"] == rows[3]["payload_digest"] and bytes(rows[7]["payload"]) == b"0\r\n\r\n"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<nav><a href=x>menu</a></nav>", ""),
    ("<html><body><header>Site</header><div class='cookie-notice'>We use cookies</div><main><h1>Title</h1><p>First  para <b>bold</b>ly<br>on<p>Second &lt;one&gt;"
     "<ul><li>a<li>b</ul><form>Name</form></main><aside>More</aside><section id=comments><p>A long reader comment about many things</p></section><footer>(c)</footer>",
     "Title\nFirst para boldly on\nSecond <one>\na\nb"),
    ("<body><script>if (a</b) x='<p>no</p>'</script><article><p>cut in a ta</p><p>tail &am<di", "cut in a ta\ntail &am")])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("outer, inner", [("article", "section"), ("div", "div"), ("div", "section")])
def test_articles_in_linked_sections_are_whole(outer, inner):
    paragraph = lambda s, i: f"Paragraph {s} {i} " + "of plain words " * 18
    sections = [[paragraph(s, i) for i in range(10)] for s in range(3)]
    body = "".join(f"<{inner}>" + "".join(f"<p>{p}<a href=x>and a link of words</a></p>" for p in ps) + f"</{inner}>" for ps in sections)
    text = html_text.main_text(f"<body><nav><a href=x>menu</a></nav><{outer}>{body}</{outer}><footer>(c)</footer></body>")
    assert text.split("\n") == [p + "and a link of words" for ps in sections for p in ps]


@pytest.mark.parametrize("start, end", [("<div class='content no-sidebar'>", "</div>"), ("<div class=has-sidebar><div class='post category-social'>", "</div></div>"),
                                        ("<article class='post category-social'>", "</article>")])
def test_wrappers_named_for_furniture_keep_the_article(start, end):
    article = "".join(f"<p>Paragraph {i} of the article with some more words</p>" for i in range(5))
    page = f"<body><div class=ad>Buy this</div>{start}{article}<div class=sidebar>More to read</div>{end}<div>(c) us</div></body>"
    assert html_text.main_text(page).split("\n") == [f"Paragraph {i} of the article with some more words" for i in range(5)]


def test_an_advert_longer_than_the_article_is_left_out():
    assert html_text.main_text("<body><div class=ad>Buy this and that and more of it today</div><article><p>Short.</p></article></body>") == "Short."


def test_archives_from_elsewhere_are_read(spark, scratch):
    def record(kind, block, **more):
        fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:0000-{kind}>", "WARC-Target-URI": "http://a/", **{k.replace("_", "-"): v for k, v in more.items()}, "Content-Length": len(block)}
        return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"

    page = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nhello"
    archive = (record("warcinfo", b"software: made up for this test\r\n") + record("response", page, WARC_Payload_Digest="sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N")
               + record("revisit", page[:-5], WARC_Refers_To="<urn:uuid:0000-response>", WARC_Payload_Digest="sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N"))
    with open(f"{scratch}/a.warc", "wb") as file:
        file.write(archive)
    rows = {r["record_type"]: r for r in warc.read(spark, f"{scratch}/a.warc").collect()}
    assert bytes(rows["response"]["payload"]) == b"hello" and rows["response"]["url"] == rows["revisit"]["url"] == "http://a/"
    assert rows["revisit"]["payload_digest"] == rows["response"]["payload_digest"] and rows["revisit"]["refers_to"] is None
