"""Language identification, BPE, personal data, pages and token records on made-up texts."""

import os
import pickle
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import bpe, language, pii, records, wrappers

ODD_TEXTS = [None, "", " ", "\n\n", "7", "a", "\x1c\x00", "é" * 3000, "x" * 50_000, "the the the",
             "<|endoftext|> end", "日本語 text", "áb", "it's  DON'T\t12 345!"]


def texts(spark, values):
    return spark.createDataFrame([(i, v, "other") for i, v in enumerate(values)],
                                 "doc_id long, text string, found string")


def test_phrases_are_longest_matches():
    known = language.SuffixAutomaton("abcabd")
    assert [known.phrases(t) for t in ("abcabd", "abd", "bdab", "zz", "")] == [1, 1, 2, 2, 0]


def test_held_out_documents_get_their_language(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    training = language.in_training_fold(F.col("doc_id"))
    model = language.learn_languages(docs.where(training))
    right = docs.where(~training).select(
        F.avg((language.detect_language(model, "text")["lang"] == F.col("lang")).cast("int")))
    assert right.first()[0] > 0.97


def test_texts_without_letters_are_undetermined(spark):
    model = language.LanguageModel({"en": " the and ", "fr": " le et "})
    rows = texts(spark, ODD_TEXTS + ["the"]).select(language.detect_language(model, "text")["lang"])
    found = [r[0] for r in rows.collect()]
    assert found[:5] == ["und"] * 5 and found[-1] == "en"
    empty = language.learn_languages(texts(spark, []).withColumn("lang", F.lit("en")))
    assert empty.detect("the") == ("und", 0.0)


def _mixed(seed, count):
    pick = random.Random(seed)
    signs = [chr(c) for c in [*range(0x180), *range(0x300, 0x340), 0x2003, 0x3042, 0x1F600]]
    parts = signs + ["'s", "'LL", " ", "  ", "\n", "<|endoftext|>", "<|startoftext|>", "the "] * 25
    return ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(count)]


def test_bpe_equals_the_library_and_decodes_exactly(spark, tokenizers_folder):
    path = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    library, coder = Tokenizer.from_file(path), bpe.load_bpe(spark, f"file://{path}")
    for text in _mixed(1, 3000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(memoryview(coder.encode(text)).cast("I")) == ids
    rows = texts(spark, ODD_TEXTS).withColumn("ids", bpe.encode_text(coder, "text"))
    for row in rows.withColumn("again", bpe.decode_ids(coder, "ids")).collect():
        assert row["again"] == (row["text"] or "") and row["found"] == "other"


def test_token_records_round_trip(spark, tokenizers_folder, scratch):
    path = os.path.join(tokenizers_folder, "word_bpe_49k.json")
    with open(path) as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    values = ODD_TEXTS + _mixed(2, 300)
    docs = texts(spark, values).withColumn("doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id")))
    ids = records.encode_words(definition, "text", 2)
    ordered = records.in_order(docs, "doc_id", "text", file_bytes=20_000)
    records.write_records(ordered.withColumn("ids", ids), "doc_id", "ids", f"{scratch}/r")
    index = records.index_records(spark, f"{scratch}/r")
    start = 0
    for row in records.ids_before(index).orderBy("start").collect():
        text = values[3 if row["record_id"] is None else row["record_id"]] or ""
        want = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (row["start"], row["n_ids"]) == (start, len(want))
        assert row["ids_crc32"] == zlib.crc32(want.tobytes())
        start += len(want)
    some = records.read_records(spark, f"{scratch}/r", index.where("record_id IN (9, 20)"))
    assert sorted(r["record_id"] for r in some.collect()) == [9, 20]


def test_new_words_of_letters_need_only_the_model(tokenizers_folder, monkeypatch):
    """Normalising and cutting text costs more than merging, so it is left to unusual words."""
    with open(os.path.join(tokenizers_folder, "word_bpe_49k.json")) as file:
        definition = file.read()
    library, coder = Tokenizer.from_str(definition), records.WordTokenizer(definition)

    def check(values):
        for value, ids in zip(values, coder.encode(pa.array(values, pa.string())).to_pylist(), strict=True):
            assert list(memoryview(ids).cast("I")) == library.encode(value, add_special_tokens=False).ids

    check([*_mixed(3, 3000), *(f"a{chr(c)}!{chr(c)}'s" for c in range(0x250)), ". , ! ( )"])
    monkeypatch.setattr(coder, "_whole_ids", None)
    check(["Zebras (Quaggas, ÉTÉS) graze,\n\tgrazing!", "", "zebras graze."])


def test_queries_share_one_loaded_tokenizer(tokenizers_folder):
    """A worker that serves several queries holds the vocabulary once."""
    with open(os.path.join(tokenizers_folder, "word_bpe_49k.json")) as file:
        first = records.WordTokenizer(file.read())
    second = pickle.loads(pickle.dumps(first))
    assert first.encode(pa.array(["some words"])) == second.encode(pa.array(["some words"]))
    assert first._tokenizer is second._tokenizer


def test_damaged_records_raise():
    content = bytearray(records.frame(1, b"\1\0\0\0") + b"\n")
    content[records.DATA_AT] ^= 1
    with pytest.raises(ValueError):
        list(records.unframe(bytes(content)))


def _plain_spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for order, (kind, pattern) in enumerate(patterns.items()):
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c.isdigit()][::-1]
            luhn = sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
            if (kind == "email" or kind == "phone" and 9 <= len(digits) <= 15
                    or kind == "ip" and all(int(p) < 256 for p in match[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn % 10 == 0):
                yield match.start(), order, match.end(), kind


def test_personal_data_spans_equal_plain_search(spark):
    # Numbers and addresses here are made up for the test.
    pick = random.Random(3)
    parts = ["1", "22", "256", "007", ".", ".", "-", " ", "+", "@", "a", "b.c", "é", "𝒳", "(", ")",
             "\n", "4111 1111 1111 1111", "x@y.com", "+1 (988) 555-2485", "1.2.3.4"]
    values = ["".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(4000)]
    rows = pii.find_spans(texts(spark, values + ODD_TEXTS + ["9" * 100_000, "a" * 100_000 + "@"]), None)
    for row in rows.where(F.col("doc_id") < len(values)).collect():
        assert [tuple(s) for s in row["spans"]] == sorted(_plain_spans(row["text"]))
    assert rows.where("text IS NULL AND size(spans) = 0").count() == 1


def test_uncertain_forms_of_personal_data(spark, sf01):
    # Numbers, addresses and passwords here are made up for the test.
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    personal = {"secret": ["password: hT7k2Qz9", "pwd='9fK2xw'"],
                "local_phone": ["reach me at (301) 555-0346 today", "phone 301-555-0346", "1 (441) 555-3597"],
                "written_email": ["write to jane.doe at mail3 dot example dot com", "bob [at] example [dot] com"]}
    harmless = ["password: required", "from 1990-1995 and 2001", "order 2024-10-17 08", "meet at noon, dot your i",
                "id 123456789012", None, ""]
    found = pii.find_spans(texts(spark, [t for kind in personal.values() for t in kind] + harmless),
                           pii.learn_proposals(docs)).orderBy("doc_id").collect()
    kinds = [{s["kind"] for s in r["spans"]} for r in found]
    assert kinds == [{kind} for kind, rows in personal.items() for _ in rows] + [set()] * len(harmless)


def test_tokens_are_proposed_wherever_their_first_digit_is(spark):
    # Made-up tokens; the last two lack a letter or a digit.
    values = ["a" * 5000 + "1", "1" * 5000 + "a", "x/" + "b" * 90 + "-7", "1" * 5000, "a" * 5000]
    found = texts(spark, values).select("doc_id", pii.proposed(F.col("text"), "token")["found"].alias("f"))
    assert [r["f"] for r in found.orderBy("doc_id").collect()] == [[v] for v in values[:3]] + [[], []]


def test_secrets_of_other_lengths_and_harmless_tokens(spark, sf01):
    # Keys, paths and codes here are made up for the test.
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    keys = ["9f3b1c7e2a4d", "x7Kq92LmZp4Rt8Wv", "b81d4e02c97f5a36e1d0", "Zk3vT9qLw2Xr7Bn5Yc8Hd1Mf6"]
    harmless = ["articles/summer/travel-guide-2024", "ABC-1234-WXYZ-1234", "release_notes_version_12"]
    model = pii.learn_proposals(docs)
    rows = texts(spark, [f"set api_key = {k} here" for k in keys] + [f"see {h} here" for h in harmless])
    found = pii.find_spans(rows, model).orderBy("doc_id").collect()
    assert [[s["kind"] for s in r["spans"]] for r in found] == [["secret"]] * 4 + [[]] * 3


def test_redaction_joins_overlaps(spark):
    rows = pii.find_spans(texts(spark, ["to x@1.2.3.4 now", None]), None)
    assert [r[0] for r in rows.orderBy("doc_id").select(pii.redact(F.col("text"), F.col("spans"))).collect()] \
        == ["to [EMAIL] now", None]


PAGE = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a>menu</a></nav>"
        "<div class='ad'>buy</div><div id=content><h1>{0} &amp; co</h1><p>first {0}<br>line<p>second"
        "&nbsp;{0} <b>bold</b>{1}</div><div class=comments><p>I disagree</p></div><footer>end</footer>")


def test_article_text_of_pages(spark):
    extra = "<ul><li>one</li><li>two</li></ul>"
    pages = spark.createDataFrame(
        [(i, "http://a.example/x", PAGE.format(f"text{i} " * 9, extra * (i % 2))) for i in range(5)]
        + [(5, None, None), (6, "odd", ""), (7, "http://b.example", "plain <i>words</i>")],
        "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(pages).collect()}
    name = " ".join(["text1"] * 9)
    assert found[1] == f"{name} & co\nfirst {name} line\nsecond {name} bold\none\ntwo"
    assert [found[i] for i in (5, 6, 7)] == ["", "", "plain words"]


def _page_texts(spark, pages):
    rows = spark.createDataFrame([(i, "http://a.example/x", p) for i, p in enumerate(pages)],
                                 "page_id long, url string, html string")
    return [r["text"] for r in wrappers.extract_main_text(rows).orderBy("page_id").collect()]


def test_title_and_lead_outside_the_text_element_stay(spark):
    page = ("<body><div id=content><h1>Title {0}</h1><div class=lead>Lead {0}</div><div class=text>"
            "<p>{1}</p><ul><li>{1} a<li>{1} b</ul></div></div>")
    bodies = [f"body{i} " * 30 for i in range(4)]
    assert _page_texts(spark, [page.format(i, b) for i, b in enumerate(bodies)]) == [
        f"Title {i}\nLead {i}\n{b.strip()}\n{b}a\n{b}b".replace("  ", " ")
        for i, b in enumerate(bodies)]


def test_each_template_of_a_host_has_its_wrapper(spark):
    first = "<body><div>Our notice</div><ul><li>One<li>Two</ul><div class=text><p>{}</p></div>"
    second = "<body><div class=text>Short {0}</div><section><h1>Story {0}</h1><p>{1}</p></section>"
    bodies = [f"body{i} " * 30 for i in range(12)]
    found = _page_texts(spark, [first.format(b) for b in bodies[:9]]
                        + [second.format(i, b) for i, b in enumerate(bodies[9:])])
    assert found[:9] == [b.strip() for b in bodies[:9]]
    assert found[9:] == [f"Short {i}\nStory {i}\n{b.strip()}" for i, b in enumerate(bodies[9:])]


def test_wrappers_have_optional_and_repeated_groups():
    wrapper, main = wrappers.infer_wrapper(
        ["<body><article><p>a</p></article>", "<body><article><h1>x</h1><p>b</p><p>c</p></article>"])
    assert ")?" in wrapper and ")+" in wrapper and main == ("body", "article")


def test_pages_with_layout_classes_and_shared_articles(spark):
    """Made-up pages: classes that name a layout, and one article under several titles."""
    body = "The same long report that several pages carry word for word."
    page = ("<body class='no-ads'><div class='content has-sidebar'><h1>Title {0}</h1><p>{1}</p></div>"
            "<div class='sidebar'>aside</div></body>")
    assert _page_texts(spark, [page.format(i, body) for i in range(3)]) == [
        f"Title {i}\n{body}" for i in range(3)]
    wrapped = "<div class='page sidebar'><nav>menu</nav><main><p>Inside {0}</p></main></div>"
    assert _page_texts(spark, [wrapped.format("x")]) == ["Inside x"]


def test_repeats_fold_in_long_pages():
    """A made-up page of about a megabyte is folded at once, not run by run."""
    rows = "".join(f"<tr><td>{i}</td>{'<td>x</td>' * (i % 7)}</tr>" for i in range(5000))
    pieces = wrappers.read_blocks(f"<table>{rows}</table>")
    started = time.monotonic()
    folded = wrappers.fold_repeats(pieces)
    assert len(folded) < len(pieces) / 100 and time.monotonic() - started < 30
    signs = [p.sign for p in wrappers.fold_repeats(wrappers.read_blocks("<i>a</i><p>b</p><p>c</p>"))]
    assert signs == ["#", "(<p>#</p>)+"]
