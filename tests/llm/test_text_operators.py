"""Text operators against brute-force versions, on small texts made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken

from tillroll.llm import bpe, decontamination, fingerprints, language_id, ngram_join, quality_rules, quotations
from tillroll.llm.repeated_passages import BYTES, WORDS, remove_repeats
from tillroll.llm.text_arrays import text_blocks

ODD = [None, "", " \n\t", "one", "é ñ ß", "A" * 5000, "For " * 300, "For " * 300, "1 2 3 | $$ %%"]


def made_up_texts(seed, n=60):
    """Random texts with exact copies, near copies and shared passages."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    passage = [word() for _ in range(90)]
    texts = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(3, 200))]
        if i % 4 == 1:
            words = texts[-1].split(" ")
            for _ in range(i % 3 * 2):
                words[rng.randrange(len(words))] = word()
        if i % 5 == 0:
            words[1:1] = passage[i : i + 60]
        texts.append(" ".join(words))
    return texts + ODD


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(made_up_texts(1))], "doc_id bigint, text string, tokens string")


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def test_components_equal_those_of_all_pairs(docs):
    rows = {r.doc_id: r.text for r in docs.collect()}
    sets = {}
    for i, text in rows.items():
        w = words_of((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and sets[b]:
                    label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect()}
    assert found == {i: (len(s), label[i]) for i, s in sets.items()}
    assert ngram_join.keep_one_of_each_group(docs).count() == len(set(label.values()))


def test_one_row_of_each_group_stays_with_or_without_an_id(spark):
    text = lambda seed: " ".join(str(random.Random(seed * 99 + i).random()) for i in range(60))
    rows = [(None, text(1)), (None, text(2)), (7, text(3)), (7, text(3)), (8, text(3) + " more"), (9, text(4)), (None, text(4)), (9, text(5)), (None, None)]
    kept = ngram_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    wanted = [(None, text(1)), (None, text(2)), (7, text(3)), (9, text(4)), (9, text(5)), (None, None)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, wanted))


@pytest.mark.parametrize("unit", [WORDS, BYTES], ids=["words", "bytes"])
def test_repeats_equal_those_of_all_windows(docs, unit):
    rows = {r.doc_id: r.text or "" for r in docs.collect()}
    units = {i: words_of(t) if unit.of_words else list(t.encode()) for i, t in rows.items()}
    seen = {}
    for i, u in units.items():
        for k in range(len(u) - unit.window + 1):
            seen.setdefault(tuple(u[k : k + unit.window]), []).append((i, k))
    gone = {(i, k + j) for places in seen.values() if len(places) > 1 for i, k in places for j in range(unit.window)}
    for r in remove_repeats(docs, unit).collect():
        left = [x for k, x in enumerate(units[r.doc_id]) if (r.doc_id, k) not in gone]
        plain = " ".join(left).encode() if unit.of_words else bytes(left)
        assert (r.n_units - r.n_removed, r.kept_sha256) == (len(left), hashlib.sha256(plain).hexdigest())


def test_passages_at_the_very_start_are_found(spark):
    rng = random.Random(5)
    words = lambda n: " ".join(str(rng.random()) for _ in range(n))
    starts = [words(WORDS.window) for _ in range(40)]
    texts = [f"{p} {words(9)}" for p in starts] + [f"{words(9)} {p}" for p in starts]
    records = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(records)
    spark.conf.set(records, "1")  # each text is looked at alone
    try:
        found = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), WORDS).collect()
    finally:
        spark.conf.set(records, before)
    assert {r.n_removed for r in found} == {WORDS.window}


def test_ids_equal_those_of_another_library_and_decode_to_the_text(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    other = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(bpe.read_ranks(ranks))}, special_tokens={})
    for r in bpe.decode(bpe.encode(docs, ranks, ends=True), ranks).collect():
        text = r.text or ""
        assert r.token_ids == other.encode_ordinary(text) and r.decoded == text.encode()
        assert not text or r.token_ends[-1] == len(text)


def test_benchmark_words_equal_those_of_a_plain_search(spark, docs):
    rows = {r.doc_id: r.text or "" for r in docs.collect()}
    items = {1: " ".join(rows[0].split()[5:30]).upper().replace("É", "é"), 2: "one", 3: None, 4: "never seen here at all"}
    found = decontamination.find_benchmark_words(docs, spark.createDataFrame(list(items.items()), "item_id bigint, text string"), limit=9)
    split = lambda t: re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").encode().lower())
    for r in found.collect():
        w, hit, seen = split(rows[r.doc_id]), set(), set()
        for item, text in items.items():
            v = split(text)
            for k in range(max(1, len(v) - 9) if v else 0):
                window = v[k : k + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        seen.add(str(item))
        assert (r.n_words, r.hits, r.items) == (len(w), sorted(hit), sorted(seen))


def test_fingerprints_follow_the_texts(docs):
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for i, r in rows.items():
        third = len(text[i]) // 3
        edited = text[i][: len(text[i]) - third] + text[i - 1 if i else max(text)][:third]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and (text[i] != edited or r.near_edited == 1)
    assert rows[0].fingerprint != rows[2].fingerprint


def test_languages_and_quality_are_learned(spark):
    rng = random.Random(3)
    say = lambda parts: " ".join("".join(rng.choices(parts, k=2)) for _ in range(60))
    rows = [(i, say(["the", "ing", "and"]) if i % 2 else say(["que", "ión", "los"]), "en" if i % 2 else "es") for i in range(300)]
    docs = spark.createDataFrame(rows + [(300, None, None), (301, "12 34", None)], "doc_id bigint, text string, lang string")
    found = language_id.identify(docs, language_id.fit(docs.where("doc_id < 200"))).where("doc_id >= 200").collect()
    assert all(r.lang_pred == (r.lang or "und") for r in found)
    marked = docs.selectExpr("if(doc_id % 3 = 0, concat(text, repeat(' $$$ ###', 40)), text) text", "cast(doc_id % 3 != 0 as int) label")
    scored = quality_rules.add_statistics(marked).withColumn("score", quality_rules.fit(marked.where("text is not null"))).collect()
    assert sum((r.score > 0.5) == bool(r.label) for r in scored if r.text and len(r.text) > 9) == 300


def test_rare_languages_are_learned_beside_copies_of_others(spark):
    rng = random.Random(4)
    say = lambda parts: " ".join("".join(rng.choices(parts, k=2)) for _ in range(60))
    rows = [(say(["the", "ing", "and"]), "en") for _ in range(6000)] + [(say(["the", "and"]), "en")] * 6000
    rows += [(say(["που", "και", "της"]), "el") for _ in range(6)]
    docs = spark.createDataFrame(rows[:-3], "text string, lang string")
    assert language_id.fit(docs, texts=20).languages == ["el", "en"]
    net = language_id.fit(docs)
    found = language_id.identify(spark.createDataFrame(rows[:9] + rows[-3:], "text string, lang string"), net).collect()
    assert [r.lang_pred for r in found] == [r.lang for r in found]


def test_replies_stand_behind_what_they_quote(spark):
    messages = [  # made-up chat turns
        (1, 0, "user", "Hello there"), (1, 1, "assistant", "> hello  THERE\nHi"), (1, 2, "user", ">> Hello there\n> Hi\nBye"),
        (1, 3, "user", "> Hello there\nAgain"), (2, 0, "user", None), (None, 1, "user", "> Hi\nlost"),
    ]
    found = quotations.conversations(spark.createDataFrame(messages, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert sorted((r.turn, r.reply_to, r.place, r.content) for r in found if r.conv_id == 1) == [
        (0, None, 0, "Hello there"), (1, 0, 1, "Hi"), (2, 1, 2, "Bye"), (3, 0, 1, "Again")
    ]
    assert len(found) == len(messages)


def test_parts_of_messages_lead_to_them(spark):
    first, second = "The plan is ready. Shall we start?\n\nThe budget is not.\nWho signs it?", "I can sign.\nAsk Ben as well."
    replies = [  # made-up chat turns, each with the turn it answers
        ("> The budget is not.\n> Who signs it?\nMe", 0),
        ("> shall we  start?\nYes", 0),
        ("> The plan is ready. Shall we start?\nYes\n\n> Who signs it?\nBen", 0),
        ("> The budget\n> is not. Who signs it?\nBen", 0),
        ("> Who signs it?\nI do\n> Ask Ben as well.\nI will", 1),
        ("> Words that nobody wrote\n>> I can sign.\nGood", 1),
        ("> Words that nobody wrote\nGood", None),
    ]
    rows = [(c, t, "user", text) for c, (reply, _) in enumerate(replies) for t, text in enumerate([first, second, reply])]
    found = quotations.conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).where("turn = 2")
    assert {r.conv_id: r.reply_to for r in found.collect()} == {c: to for c, (_, to) in enumerate(replies)}


def test_memory_of_a_worker_stays_small_for_many_texts():
    text = " ".join(f"word{i}" for i in range(2_000))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(300)), "text": [text] * 300})
    tracemalloc.start()
    for block in text_blocks([batch]):
        ngram_join.shingle_sets(block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24_000_000
