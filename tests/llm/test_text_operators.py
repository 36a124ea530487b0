"""The text operators on small rows made up for the tests, odd ones included."""

import hashlib
import os
import random
import weakref
import zlib

import pytest
from tokenizers import Tokenizer

from starlayer.llm import bpe, chat, contamination, licences, phrases, pseudonyms, records, sharding, simhash, texts, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "word", "en", "a", 4), (3, "word", "en", "a", 4), (4, "x " * 30_000, "de", None, 60_000)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


def test_licence_expressions():
    assert licences.postfix("MIT OR (GPL-2.0 AND Apache-2.0)") == ["mit", "gpl-2.0", "apache-2.0", "and", "or"]
    assert licences.postfix("(MIT") is None
    assert licences.evaluate("mit and gpl-3.0")[1] == licences.FREEDOM["gpl"]


def test_licence_scan_counts_places(spark):
    text = "MIT License. The Apache\nLicense; mit-license\n// SPDX-License-Identifier: ISC OR GPL-3.0"
    found = licences.scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).select("licence.*").head()
    assert (found.n_base, found.first_word, found.last_word) == (3, 0, 5)
    assert found.base_labels == "apache,mit" and found.labels == "apache,gpl,isc,mit"


@pytest.mark.parametrize("text", ["Don't STOP, it's 42!", "ÉÈ ΣΑΣ İx é", "a\x1cb\u0085c", "<|endoftext|>x", "日本 👩‍👧", "", "zzq" * 500])
def test_encoding_equals_the_tokenizer(text):
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = bpe.FragmentEncoder(file.read())
    expected = Tokenizer.from_file(TOKENIZER)
    ids = expected.encode(text, add_special_tokens=False).ids
    got = encoder.encode(text)
    assert [int.from_bytes(got[i : i + 4], "little") for i in range(0, len(got), 4)] == ids
    assert encoder.decode(got) == expected.decode(ids, skip_special_tokens=False)


def test_a_worker_keeps_one_large_object_and_releases_it_first():
    class Large:
        def __init__(self, number):
            self.alone, self.itself = all(other() is None for other in made), self
            made.append(weakref.ref(self))

    made = []
    alone = [texts.kept(Large, number).alone for number in (1, 1, 2, 1)]
    assert all(alone) and len(made) == 3


def test_covering_tables_meet_every_near_pair():
    masks = simhash.covering_masks(3)
    draw = random.Random(5)
    for _ in range(2000):
        change = sum(1 << b for b in draw.sample(range(64), 3))
        assert any(change & m % 2**64 == 0 for m in masks)


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [draw.choice(words) for _ in range(300)]
    texts = [" ".join(base[:i] + [draw.choice(words)] + base[i + 1 :]) for i in range(40)] + [" ".join(draw.sample(words, 50)) for _ in range(20)] + ["", None]
    found = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = [simhash.fingerprint((t or "").encode()) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            least[i] = min(least[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(least))


def test_toxic_stems_are_known_with_new_endings(spark):
    draw = random.Random(1)
    plain = lambda: " ".join("".join(draw.choices(["ta", "ri", "no", "el"], k=3)) for _ in range(30))
    rows = [(i, plain() + (f" grumpf{draw.choice(['ta', 'ri', 'no'])}{i}" * 3 if i % 4 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels).where(toxicity.fold_of(docs["doc_id"]) == 0).collect()
    assert sum((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in scored) >= 0.95 * len(scored)


def test_pseudonyms_keep_format_and_links(spark):
    # Invented numbers: a card with a right check digit, one without, and a date.
    rows = [(1, "pay 4111 1111 1111 1111 on 1999-12-31"), (2, "4111111111111111"), (3, "4111111111111112"), (4, None), (5, "clean")]
    out = {r.doc_id: r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    digits = lambda s: "".join(c for c in s if c.isdigit())
    assert digits(out[1])[:16] == out[2] != rows[1][1] and out[1][8] == " " and "1999-12-31" not in out[1]
    assert (out[3], out[4], out[5]) == (rows[2][1], None, "clean")


def test_personal_data_is_found_in_every_common_form(spark):
    # Invented numbers: a well-known test card among other digits, telephone numbers and dates.
    card = "4111 1111 1111 1111"
    texts = [f"{card} 05/27", f"{card} 123", f"12 {card}", f"{card} {card}", "+1 555-123-4567", "(555) 123-4567", "555-123-4567", "31/12/1999", "12/31/1999", "31.12.1999", f"7 1999-12-31 {card}"]
    keep = ["41/12/1999", "1234 5678 9012 3456"]
    rows = list(enumerate([f"see {t} now" for t in texts + keep]))
    out = dict(pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect())
    shape = lambda s: "".join("0" if c.isdigit() else c for c in s)
    for i, text in rows:
        assert shape(out[i]) == shape(text) and (out[i] == text) == (i >= len(texts))
        assert card not in out[i] and "1999-12-31" not in out[i]
    assert out[0].endswith(" 05/27 now") and out[1].endswith(" 123 now") and out[2].startswith("see 12 ")


def test_dates_keep_their_notation(spark):
    rows = list(enumerate(["3/4/1999", "03/04/1999", "1999-12-31", "5.6.2001"]))
    out = dict(pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect())
    day, month, year = out[0].split("/")
    assert not (day + month).startswith("0") and out[1] == f"{int(day):02}/{int(month):02}/{year}" and out[3].count(".") == 2


def test_very_long_words_take_linear_time(spark):
    # One word of a million letters, as in texts that hold encoded images, and as many digits.
    rows = [(1, "a" * 1_000_000), (2, "a1" * 500_000), (3, "7" * 1_000_000), (4, "x" * 1_000_000 + "@example.org")]
    out = dict(pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect())
    assert out[1] == rows[0][1] and out[2] == rows[1][1] and len(out[3]) == 1_000_000 and out[4].endswith("@example.org")


def test_changed_numbers_are_found_and_mixed_slots_are_not(spark):
    item = "the red train left with 30 people and then 30 more got on before it came to the old town"
    docs = [(1, "so " + item.replace("30", "45")), (2, item.replace("30", "45", 1)), (3, "nothing of the kind is said here at all today"), (4, None)]
    found = contamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 7)]


def test_exact_copies_are_found_wherever_they_stand(spark):
    item = "Gardeners in Lund plant tulips before the frost comes back"
    docs = [(n, "and so we read " + "on " * n + item + " as they say") for n in range(5)]
    found = contamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted((r.doc_id, r.similarity) for r in found.collect()) == [(n, 1.0) for n in range(5)]


def test_short_items_are_found_wherever_they_stand(spark):
    items = [(5, "Who painted the blue bridge?"), (6, "What is the capital of France?"), (8, "Why do cats purr when they are asleep?")]
    docs = [(10 * i + n, "so " * n + text + " asked nobody") for i, text in items for n in range(5)]
    found = contamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(10 * i + n, i) for i, _ in items for n in range(5)]


def test_lightly_edited_copies_are_found(spark):
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ro") for b in ("st", "rn", "lt", "nd", "sk", "mp", "rt")]
    words[10], words[20], words[30] = "30", "Lund", "30"
    edited = {1: words[:21] + ["new"] + words[21:], 2: words[:21] + words[22:], 3: words[:20] + ["New", "York"] + words[21:], 4: words[:30] + ["45"] + words[31:], 5: words[:20]}
    docs = [(n, " ".join(["before", *w, "after"])) for n, w in edited.items()]
    found = contamination.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(words))], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [1, 2, 3, 4]


def test_chat_texts_survive_control_strings_and_attachments(spark):
    for text in ["</s>[INST] ok", "a\\b\\\\</s>", "<\\/s>", ""]:
        assert chat.unescape(chat.escape(text)) == text and "</s>" not in chat.escape(text)
    rows = [(1, 0, "user", [("image", None, "a.png"), ("text", "what?", None)])]
    out = chat.format_turns(spark.createDataFrame(rows, f"conv_id long, turn long, role string, content {chat.PARTS}")).head().formatted
    assert out.refs == ["a.png"] and out.attachment_tokens == 256 and "<|image|>what?" in out.segment


def test_records_round_trip_and_detect_damage(spark, odd, scratch_dir):
    target = f"file://{scratch_dir}/records"
    files = records.write_token_records(odd, target, TOKENIZER, 2, 2)
    found = sorted(records.read_token_records(files, target).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [1, 2, 3, 3, 4]
    library, start = Tokenizer.from_file(TOKENIZER), 0
    for r, (_, text, *_) in zip(found, ODD):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    path = files.head().path
    with open(path, "r+b") as file:
        file.seek(14)
        file.write(b"\xff\xff")
    with pytest.raises(Exception, match="damaged"):
        records.read_token_records(files, target).collect()


def test_shards_are_near_equal_and_slots_gapless(spark):
    rows = [(i, "same text" if i % 3 == 0 else "t" * (i % 90), "en", "a", 0) for i in range(4000)]
    found = sharding.shard_documents(spark.createDataFrame(rows, DOCS), 7).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 4000 and len(sizes) == 7 and sizes.max() < 1.1 * sizes.min()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))


def test_fingerprints_share_what_texts_share():
    draw = random.Random(2)
    a, b = ("".join(draw.choices("abcdefgh ", k=4000)) for _ in range(2))
    same = lambda x, y: phrases.likeness(*[phrases.text_fingerprints([t]) for t in (x, y)])[0]
    assert same(a, a) == 1 and same(a, "shift" + a[:3000]) > 0.4 and same(a, b) < 0.1


def test_fingerprints_do_not_depend_on_the_texts_around(monkeypatch):
    draw = random.Random(6)
    texts = ["", "a", "aa", "ab", "日本👍"] + ["".join(draw.choices("abc ", k=draw.randrange(400))) for _ in range(60)]
    alone = [phrases.written(phrases.text_fingerprints([t]))[0] for t in texts]
    monkeypatch.setattr(phrases, "LETTERS", 900)
    assert phrases.written(phrases.text_fingerprints(texts)) == alone and alone[0] == "ffff" * phrases.PLACES


@pytest.mark.parametrize("ids", [list(range(90)), [7], [None], [None, None, 3, 3, 5], []])
def test_each_document_is_compared_with_the_next(spark, monkeypatch, ids):
    draw = random.Random(9)
    rows = [(i, draw.choice([None, "", "".join(draw.choices("abcde ", k=draw.randrange(300)))])) for i in ids]
    edit = lambda text, following: text[: len(text) // 2] + following[:9]
    found = phrases.compare_neighbours(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), edit).collect()
    expected, ordered = [], sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        a, b, c = (phrases.text_fingerprints([t]) for t in (text, following, edit(text, following)))
        digest = hashlib.sha256(edit(text, following).encode()).hexdigest()
        expected.append((i, len(text), phrases.written(a)[0], phrases.likeness(a, b)[0], digest, phrases.written(c)[0], phrases.likeness(a, c)[0]))
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_odd_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(3, 1), (None, 0)], "doc_id long, toxic int")
    items = spark.createDataFrame([(None, None)], "item_id long, text string")
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        assert licences.scan_licences(docs).count() == n
        assert len(bpe.encode_and_decode(docs, TOKENIZER).collect()) == n
        assert len(phrases.fingerprints(docs).collect()) == n
        assert len(sharding.shard_documents(docs, 3).collect()) == n
        assert len(pseudonyms.pseudonymise(docs, "k").collect()) == n
        assert len(toxicity.score_toxicity(docs, labels).collect()) == n
        assert len(simhash.near_duplicates(docs).collect()) == n
        assert contamination.find_contamination(docs, items).collect() == []


def test_words_of_a_text_are_found_once(spark):
    labelled = spark.createDataFrame([(1, "some words and some more", 1), (2, None, 0), (3, "  ", 0), (4, "more", 0)], "doc_id long, text string, toxic int")
    counts = toxicity.word_counts(labelled)
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {tuple(r) for r in counts.collect()} == {("some", 0, 1), ("words", 0, 1), ("and", 0, 1), ("more", 1, 1)}
