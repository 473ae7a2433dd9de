"""Languages, web pages, chat transcripts, and the pipeline."""

import itertools

import pytest
from pyspark.sql import functions as F

from nutriprofile.llm import chat, html_text, language_id
from tests.conftest import data_root
from tests.llm.conftest import NAMES


def test_held_out_languages(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet")
    held_out = F.pmod(F.col("doc_id"), F.lit(3)) == 0
    model = language_id.train(docs.where(~held_out))
    found = docs.where(held_out).select("lang", language_id.identify(F.col("text"), model).alias("found"))
    right, rejected = found.agg(F.avg((F.col("lang") == F.col("found.lang")).cast("int")), F.avg(F.col("found.rejected").cast("int"))).first()
    assert right > 0.95 and rejected < 0.03
    assert model.predict(None) == model.predict("12 - ?!") == ("und", 0.0)
    assert model.predict("Съешь же ещё этих мягких французских булок")[1] < model.threshold


def test_languages_of_odd_rows(docs, no_docs):
    kept = language_id.keep_identified(docs, language_id.train(docs))
    assert kept.columns == NAMES
    assert not {3, 4, 5, 6} & {r["doc_id"] for r in kept.collect()}
    nothing = language_id.train(no_docs)
    assert language_id.keep_identified(docs, nothing).count() == 0


def test_copies_count_once_in_training(spark, monkeypatch):
    monkeypatch.setattr(language_id, "fit", lambda texts, labels: list(zip(texts, labels, strict=True)))
    docs = spark.range(3000).selectExpr("concat('text ', greatest(id, 2980)) as text", "'en' as lang")
    assert language_id.train(docs, rows_per_language=50) == [(f"text {i}", "en") for i in range(2980, 3000)]


ORDINARY = f"<p>{'word ' * 60}</p>"
PAGES = {
    "article": (
        "<html><head><title>T</title></head><body><nav><ul><li><a href=/>Home</a></ul></nav><header>Site</header>"
        "<div class='cookie-notice'>We use cookies.</div><article><header><h1>A &amp; B</h1></header><p>First&nbsp;  <b>para</b>graph<br>here."
        "<p>Second.<div class=ad>Buy</div><script>var a='</p>';</script><form>Mail</form></article>"
        "<section id=comments><article>Nice!</article></section><footer>&copy;</footer>",
        "A & B\nFirst paragraph here.\nSecond."),
    "no article": (
        "<div class=menu>a b c</div><div><h2>Title</h2><p>A paragraph long enough to be read by someone, with more to say.</p>"
        "<p>Another one that goes on for about as long as the first did.</p></div><ul><li><a href=x>x</a><li><a href=y>y</a></ul>",
        "Title\nA paragraph long enough to be read by someone, with more to say.\nAnother one that goes on for about as long as the first did."),
    "one long paragraph": (
        f"<div><h1>T</h1>{ORDINARY * 20}<p>{'long ' * 2000}</p>{ORDINARY * 20}<ul><li>a<li>b</ul><p>End.</p></div><ul><li><a href=x>x</a></ul>",
        "\n".join(["T", *["word " * 59 + "word"] * 20, "long " * 1999 + "long", *["word " * 59 + "word"] * 20, "a", "b", "End."])),
    "article in sections": (
        f"<div><div>{ORDINARY * 3}<p>{'long ' * 2000}</p>{ORDINARY * 3}</div><div>{ORDINARY * 9}</div></div>",
        "\n".join([*["word " * 59 + "word"] * 3, "long " * 1999 + "long", *["word " * 59 + "word"] * 12])),
    "nothing around the article": (
        f"<body><ul><li><a href=x>x</a><li><a href=y>y</a></ul><h1>T</h1>{ORDINARY}<p>End.</p><ul><li><a href=x>x</a></ul>",
        "\n".join(["T", "word " * 59 + "word", "End."])),
    "names of wrappers": (
        "<div class='content-sidebar-wrap'><div class='page has-sidebar'><article class='post comment-open'><p class=overflow-hidden>Text.</p>"
        "<h2 id=market-share>Market share</h2><div class='comment-list'>Nice!</div></article><div class=left-sidebar>More</div></div></div>",
        "Text.\nMarket share"),
    "article in an overlay": ("<div class=overlay><article class=promo><p>All there is to read.</article></div><div class=sidebar><article>More</article></div>", "All there is to read."),
    "long comment": ("<article><p>Text.</article><div class=comments><article>Longer than what it is about.</article></div>", "Text."),
    "only markup": ("<html><body><nav>x</nav><!-- open", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert html_text.main_text(html) == text


def test_main_text_column(spark):
    pages = spark.createDataFrame([(h,) for h, _ in PAGES.values()], "html string")
    assert [r[0] for r in pages.select(html_text.extract_main_text(F.col("html"))).collect()] == [t for _, t in PAGES.values()]


def test_transcripts_can_be_read_back_exactly():
    # Made-up texts that imitate or cut the control strings.
    parts = ["<", "|", "<|im_end|>", "<|im_start|>assistant", "\\", "\n", "a"]
    texts = ["".join(p) for n in range(4) for p in itertools.product(parts, repeat=n)]
    messages = [(("assistant", "us\\er\n")[i % 2], t) for i, t in enumerate(texts)]
    transcript, mask = chat.render(messages)
    assert chat.parse(transcript) == messages
    assert [chat.unescape(transcript[a:b]) for a, b in mask] == [t for r, t in messages if r == "assistant"]


def test_events_fold_into_final_messages(spark):
    # Made-up logs.
    log = [
        (1, 5, "delta", None, "lo"), (1, 1, "message", "user", "Hey"), (1, 2, "edit", None, "Hi"), (1, 3, "message", "assistant", "Draft"),
        (1, 4, "regenerate", None, None), (1, 4, "delta", None, "lost"), (1, 5, "delta", None, "Hel"), (2, 1, "delta", None, "nothing to add to"),
        (None, None, "message", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id bigint, seq int, kind string, role string, text string")
    made = {r["conv_id"]: chat.parse(r["transcript"]) for r in chat.format_conversations(events).collect()}
    assert made == {1: [("user", "Hi"), ("assistant", "Hello")], 2: [], None: [("", "")]}
    assert chat.format_conversations(events.limit(0)).count() == 0


def test_long_conversations_go_on_in_further_rows(spark, monkeypatch):
    # Made-up logs; the ids are too large for a double, and rows without one are a conversation.
    long, other = 2**60 + 1, 2**60
    events = spark.range(3000).selectExpr(
        f"case id % 3 when 0 then {long} when 1 then {other} end as conv_id", "id as seq", "if(id div 3 % 4 = 0, 'message', 'delta') as kind",
        "if(id div 12 % 2 = 0, 'user', 'assistant') as role", "concat(id, ' <|') as text")
    whole = {r["conv_id"]: r for r in chat.format_conversations(events).collect()}
    digests = set(chat.transcript_digests(chat.format_conversations(events)).collect())
    assert set(whole) == {long, other, None} and {r["n_turns"] for r in digests} == {250}
    monkeypatch.setattr(chat, "PART", 500)
    parts = sorted(chat.format_conversations(events).collect(), key=lambda r: r["part"])
    assert max(len(r["transcript"]) for r in parts) < 600
    for conversation, row in whole.items():
        assert "".join(r["transcript"] for r in parts if r["conv_id"] == conversation) == row["transcript"]
    for in_order in (False, True):
        assert set(chat.transcript_digests(chat.format_conversations(events), in_order).collect()) == digests


def test_pipeline_stages_take_any_rows(spark, docs, no_docs):
    import corpus_pipeline

    folder = f"{data_root()}/sf0.001"
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).columns == NAMES
        assert stage(spark, no_docs, folder).count() == 0


def test_pipeline(spark):
    import corpus_pipeline

    mix = corpus_pipeline.run(spark, f"{data_root()}/sf0.001")
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert mix.count() > 200
