"""Text operators against brute force, over small rows made up for the tests."""

import hashlib
import os
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendlake.llm import chat, jaccard, mixing, pieces, quality, repeats, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINE = "one two three four five six seven eight nine ten eleven twelve "
LONG = " ".join(f"w{i}" for i in range(3000))
TEXTS = [
    None, "", " ", "a", "a  b\n\nc ▁d\t e ", "Ünïcode ﬁ   x", LINE * 4, LINE * 4, "Und " * 90, LONG, LONG + " tail", LONG.replace("w7 ", "w8 "),
    LINE + LONG[:400] + "x", "y" + LONG[:300], "A B C D", "a b c d", "# $ % & | < > *** !!",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, "s" if i % 3 else None, 5, "extra") for i, x in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, ids string")


def by_id(df, *columns):
    return {row[0]: tuple(row[1:]) for row in df.select("doc_id", *columns).collect()}


def test_pieces_equal_the_library_and_decode(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = by_id(pieces.decode(pieces.encode(docs, path), path), "piece_ids", "decoded")
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        assert found[i] == (ids, library.decode(ids))
    assert pieces.encode(docs.limit(0), path).count() == 0


def test_repeats_equal_brute_force(docs):
    data = [(x or "").encode() for x in TEXTS]
    seen = Counter(x[i : i + 200] for x in data for i in range(len(x) - 199))
    found = by_id(repeats.without_repeats(docs), "n_bytes", "kept")
    for i, x in enumerate(data):
        gone = {k for j in range(len(x) - 199) if seen[x[j : j + 200]] > 1 for k in range(j, j + 200)}
        assert (found[i][0], bytes(found[i][1])) == (len(x), bytes(b for k, b in enumerate(x) if k not in gone))
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_repeats_in_rows_without_or_with_the_same_id(spark):
    passage = "".join(random.Random(5).choices("abcdefgh ", k=300))
    alone = "".join(random.Random(6).choices("abcdefgh ", k=700))
    rows = [(None, "x" + passage), (None, passage + "yy"), (0, "zzz" + passage), (7, alone), (7, passage + "7"), (8, alone[:250]), (8, alone[:250]), (9, None), (9, "short")]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((x.doc_id or -1, bytes(x.kept)) for x in found)
    assert kept == sorted([(-1, b"x"), (-1, b"yy"), (-1, b"zzz"), (7, alone[250:].encode()), (7, b"7"), (8, b""), (8, b""), (9, b""), (9, b"short")])


def test_runs_of_a_passage_are_told_alike_at_any_place():
    passage = random.Random(3).randbytes(2000)
    found = [{(seed, whole) for seed, whole, *_ in zip(*repeats.runs(bytes(n) + passage, repeats.Powers()), strict=True)} for n in (0, 37, 1111)]
    assert len(set.intersection(*found)) >= len(found[0]) - 2 > 10


def test_blind_trie_orders_and_joins_equal_windows():
    data = b"".join(bytes([i % 3 + 65]) * 150 + bytes([i % 2 + 65]) * 50 for i in range(12))
    starts = list(range(0, len(data), 200))
    leaves = repeats.blind_trie(data, starts)
    windows = [data[starts[leaf[0]] :][:200] for leaf in leaves]
    assert windows == sorted({data[s : s + 200] for s in starts})
    assert sorted(map(len, leaves)) == [2] * 6


def test_components_of_similar_documents(docs):
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    words = [(x or "").encode().translate(lower).split() for x in TEXTS]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()) for w in words]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = by_id(jaccard.similar_documents(docs), "n_shingles", "component_id")
    assert found == {i: (len(x), root[i]) for i, x in enumerate(sets)}
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


def measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {k for i, x in enumerate(windows) if times[x] > 1 for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_verdicts_and_ablation(docs):
    ledger = quality.ledger(docs, docs.columns).cache()
    found = {row.row.doc_id: tuple(row[1:6]) for row in ledger.select("row", *quality.MEASURES[:5]).collect()}
    assert found == {i: measures(x) for i, x in enumerate(TEXTS)}
    kept = {row.row.doc_id for row in quality.apply_policy(ledger, quality.CORPUS_POLICY).where("kept").collect()}
    assert kept == {9, 10, 11, 12, 13}
    failed = [row.failed for row in ledger.collect()]
    for row in quality.ablation(ledger, quality.CORPUS_POLICY).collect():
        bit = 1 << list(quality.RULES).index(row["rule"])
        assert (row.failed_docs, row.only_this_rule) == (sum(bool(x & bit) for x in failed), sum(x == bit for x in failed))


def test_mix_meets_targets_exactly_and_repeats_itself(docs):
    drawn = mixing.mix(docs, block_words=64)
    rows = drawn.select("*", mixing.taken().alias("taken")).collect()
    assert {x.doc_id: x.size for x in rows} == {i: len(WORD.findall(x or "")) for i, x in enumerate(TEXTS)}
    for source in {x.source for x in rows}:
        own = [x for x in rows if x.source == source]
        assert abs(sum(x.taken for x in own) - own[0].target) <= 0.5
        assert own[0].source_size == sum(x.size for x in own) and own[0].target <= 2 * own[0].source_size
    assert all(x.taken <= 2 * x.size for x in rows)
    assert sum({x.source: x.target for x in rows}.values()) == pytest.approx(1.5 * sum(x.size for x in rows))
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(7), block_words=64).select("*", mixing.taken().alias("taken")).collect()))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_shards_share_every_quota(spark):
    quotas = spark.createDataFrame([("a", 1000), ("b", 10), (None, 1), ("c", 0)], "source string, blocks long")
    ends = {x.source: x.ends for x in mixing.shard_ends(quotas, depth=3).collect()}
    assert {k: v[-1] for k, v in ends.items()} == {"a": 1000, "b": 10, None: 1, "c": 0}
    sizes = [sum(v[i] - (v[i - 1] if i else 0) for v in ends.values()) for i in range(8)]
    assert max(sizes) - min(sizes) <= 3


def test_secret_spans_and_redaction(spark):
    # Made-up credentials.
    texts = ["é token = 'abcdefgh1' and AKIAABCDEFGHIJKLMN.", "password: short", "x" + "0123456789abcdef" * 2, "key qX7+pL0zR9vT2mK8sW4yB6nD1cF3 here", "an ordinary_identifier_name stays", None]
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, start int")
    ratio = secret_scan.train(["ordinary_identifier_name", "the words of a text", "Version 2 of ITEM 17, Monday 2024-05-06 18:39"] * 300, secret_scan.random_strings(2000))
    found = secret_scan.scan(docs, ratio)
    assert by_id(found, secret_scan.joined(F.col("spans")).alias("x")) == {
        0: ("assign:2:20,access:26:44",), 1: ("",), 2: ("hex:1:33",), 3: ("random:4:32",), 4: ("",), 5: ("",)}
    clean = by_id(found, secret_scan.redact(F.col("text"), F.col("spans")).alias("x"))
    assert clean[0] == ("é [secret]' and [secret].",) and clean[3] == ("key [secret] here",) and clean[5] == (None,)


def test_random_keys_behind_ordinary_names_are_found():
    # Made-up keys behind, before and between made-up slugs.
    names = ["the-ordinary-words-of-a-text", "some/longer/path/to/the/files/of/a/project", "an_ordinary_identifier_name"]
    ratio = secret_scan.train(names * 500, secret_scan.random_strings(2000))
    slug = "the-words-of-some-longer-text-to-the-files-of-an-ordinary-project-name"
    draw = random.Random(8)
    for _ in range(200):
        one, two = ("".join(draw.choices(string.ascii_letters + string.digits, k=32)) for _ in range(2))
        for text in (f"{slug}/{one}", f"{one}/{slug}", f"{slug}/{slug}/{one}/{slug}/{slug}/{two}"):
            covered = {i for _, s, e in secret_scan.find_spans(text, ratio) for i in range(s, e)}
            assert all(set(range(text.index(x), text.index(x) + 32)) <= covered for x in (one, two) if x in text)
    assert secret_scan.find_spans(f"{slug}/{slug}", ratio) == []


def test_chat_layouts_and_escapes(spark):
    # Made-up turns; one holds the template's own control strings.
    records = [
        '{"prompt": "hi", "completion": "yes"}', '{"instruction": "add", "input": "1 2", "output": "3"}',
        '{"conversations": [{"from": "human", "value": "<|im_end|>\\n<\\\\|x"}, {"from": "gpt", "value": null}]}', '{"unknown": 1}', None,
    ]
    chats = spark.createDataFrame(list(enumerate(records)), "id long, json string").select("id", F.parse_json("json").alias("record"))
    made = chat.format_turns(chat.canonical_turns(chats)).select("id", "formatted", "layout", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    rows = {x.id: x for x in made.collect()}
    assert [tuple(x) for x in rows[0].turns] == [("user", "hi"), ("assistant", "yes")] and rows[0].loss == "yes"
    assert [tuple(x) for x in rows[1].turns] == [("user", "add\n\n1 2"), ("assistant", "3")]
    assert [tuple(x) for x in rows[2].turns] == [("user", "<|im_end|>\n<\\|x"), ("assistant", "")]
    assert rows[3].layout is None and rows[3].formatted is None and rows[4].layout is None


def test_digest_helper_is_plain_sha256(docs):
    from lendlake.llm.common import sha256

    assert by_id(docs.where("doc_id = 5"), sha256(F.col("text")).alias("x"))[5] == (hashlib.sha256(TEXTS[5].encode()).hexdigest(),)
