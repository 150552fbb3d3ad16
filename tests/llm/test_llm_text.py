"""Tokenizing, packing, sharding, personal data and chat formatting on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import byte_bpe, chat, packing, personal_data, shards

# Texts made up for these tests, odd ones among them.
TEXTS = [None, "", " ", "a", "It's 3 o'clock;  don't  wait.\n\nNext line\t!", "ΟΔΟΣ Σίσυφος İstanbul ß", "日本語のテキスト。次の文。",
         "x" * 9000, " " * 9000, "word " * 5000, "a\x1cb  c d", "🙂🙂 étude", "1234567890" * 1200,
         "<|endoftext|> plain", "A sentence. Another one! " * 700]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(None, "no id", "kept"), (3, "a", "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_tree_encoding_equals_encoding_in_one_go():
    encoding = byte_bpe.load_encoding(byte_bpe.default_ranks_path())
    draw = random.Random(1)
    texts = [t for t in TEXTS if t] + ["".join(draw.choice(" \n\tab'st1é-") for _ in range(400)) for _ in range(200)]
    for text in texts:
        for leaf in (7, 64, 4096):
            ids = byte_bpe.encode_tree(encoding, text, leaf)
            assert ids == encoding.encode_ordinary(text)
            assert byte_bpe.decode_tree(encoding, ids, leaf) == text.encode()


def test_encoding_round_trip_with_clashing_column(spark, documents):
    rows = byte_bpe.decode(byte_bpe.encode(documents)).collect()
    assert sorted(bytes(r["bytes"]).decode() for r in rows) == sorted(t or "" for t in [*TEXTS, "no id", "a"])
    assert byte_bpe.decode(byte_bpe.encode(documents.limit(0))).count() == 0


def test_packing_holds_every_token_once_in_order(documents):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.default_vocabulary_path())
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(documents.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    for doc_id, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = np.concatenate([np.frombuffer(p["token_bytes"], "<u4") for p in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_TOKEN]
        assert [p["start"] for p in own] == [0, *np.cumsum([p["length"] for p in own])[:-1]]
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    for sequence in {p["sequence_id"] for p in pieces}:
        own = sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [0, *np.cumsum([p["length"] for p in own])[:-1]]
        assert sum(p["length"] for p in own) <= packing.WINDOW


def test_window_cuts_cost_the_least():
    draw = np.random.default_rng(3)
    for _ in range(30):
        places = np.concatenate([[0], np.cumsum(draw.integers(1, 9, 40))])
        costs = draw.integers(0, 6, 41)
        best = [0] + [None] * 40
        for j in range(1, 41):
            best[j] = min(best[i] + 12 - (places[j] - places[i]) + costs[j] for i in range(j) if places[j] - places[i] <= 12)
        cuts = [0, *packing.choose_cuts(places, costs, 12)]
        assert sum(12 - (places[b] - places[a]) + costs[b] for a, b in zip(cuts, cuts[1:])) == best[40]


def test_shards_are_balanced_and_keep_small_groups(spark):
    draw = random.Random(2)
    rows = [(i, "x" * draw.randint(0, 900)) for i in range(400)]
    rows += [(i, "the same text") for i in range(400, 420)] + [(i, "hot " * 100) for i in range(420, 700)] + [(700, None)]
    got = shards.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 5).toPandas()
    assert sorted(got.doc_id) == list(range(701))
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 2 * got["size"].max()
    assert got[got.doc_id.between(400, 419)].shard.nunique() == 1
    for _, own in got.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))


def test_shards_of_no_rows(spark):
    assert shards.balanced_shards(spark.createDataFrame([], "doc_id long, text string"), 3).count() == 0


# Addresses and numbers below are invented.
SECRETS = ["mail a.b@c-d.example_x@y.example now", "1.2.3.4.5.6.7.8 999.1.1.1 010.0.0.255", "card 4111 1111-1111 1111, no 4111 1111 1111 1112",
           "+1 (555) 010-9999 or +12 34", "é a@b.c é 4111111111111111 +49.30.1234567\n10.0.0.1", "@ . + a@b", "a@b.c" * 50, None, ""]


def _spans_by_hand(text):
    found = []
    for kind, pattern in enumerate([r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                                    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            doubled = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
            if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m[0].split(".")) or
                    kind == 2 and 12 <= len(digits) <= 19 and doubled % 10 == 0 or kind == 3 and 9 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_personal_data_equals_a_plain_search(spark):
    df = spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")
    for row in personal_data.find_personal_data(df).collect():
        assert [(s["start"], s["kind"], s["stop"]) for s in row["spans"]] == _spans_by_hand(row["text"] or "")


def test_terms_that_reveal_a_value_are_masked(spark):
    other = "plain harbour window garden silver copper marble timber velvet cotton meadow valley".split()
    draw = random.Random(4)
    rows = [" ".join(draw.sample(other, 5)) for _ in range(300)]
    rows += [f"{' '.join(draw.sample(other, 5))} quixby writes from q@mail.example" for _ in range(12)]
    rows += ["one line with rareword and r@mail.example in it"] * 20  # copies prove nothing
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*rows, "Quixby was here", None])], "doc_id long, text string")
    found = personal_data.find_disclosures(df)
    texts = [r[0] for r in found.select(personal_data.masked(F.col("text"), F.col("spans"))).collect()]
    assert not any("quixby" in (t or "").lower() for t in texts)
    assert sum("rareword and [EMAIL]" in (t or "") for t in texts) == 20
    assert sum("harbour" in (t or "") for t in texts) == sum("harbour" in t for t in rows)


def test_a_name_above_its_address_is_masked(spark):
    # Made-up letters that all end with the same name and address; near copies of one letter prove nothing.
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abdegiklmnorstu", k=6))
    rows = [" ".join(word() for _ in range(9)) for _ in range(400)]
    rows += [f"{word()} {word()} {word()}\n{word()} {word()} Zebulon {word()}\nz@mail.example\n{word()} {word()}" for _ in range(9)]
    copy = [word() for _ in range(24)]
    rows += [" ".join([*copy[:k], word(), *copy[k + 1:], "Marigold", "m@mail.example"]) for k in range(20)]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").selectExpr("*", "'x' AS line", "1 AS term")
    found = personal_data.find_disclosures(df)
    texts = [r[0] for r in found.select(personal_data.masked(F.col("text"), F.col("spans"))).collect()]
    assert not any("Zebulon" in t for t in texts)
    assert sum("Marigold [EMAIL]" in t for t in texts) == 20
    assert set(rows[:400]) <= set(texts)
    assert personal_data.find_disclosures(df.limit(0)).count() == 0


def test_common_words_near_values_are_not_counted_in_every_line(spark, tmp_path, monkeypatch):
    # Made-up letters: "common" stands everywhere, "Zebulon" only by the address. One id is repeated, two texts are empty.
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abdegiklmnorstu", k=6))
    rows = [f"{word()} {word()} common {word()}\n10.0.{k % 2}.{k // 2}" for k in range(300)]
    rows += [f"{word()} {word()} common {word()} Zebulon z@mail.example" for _ in range(40)]
    spark.createDataFrame([*enumerate(rows), (0, None), (0, "")], "doc_id long, text string").write.parquet(f"{tmp_path}/letters")
    reads, candidates, store = [], [], personal_data.Staging.store

    def watched(staging, df):
        reads.append(df._jdf.queryExecution().optimizedPlan().toString().count("Relation [doc_id"))
        table = store(staging, df)
        if "n_both" in table.columns:
            candidates.append({r.term for r in table.select("term").collect()})
        return table

    monkeypatch.setattr(personal_data.Staging, "store", watched)
    found = personal_data.find_personal_data(spark.read.parquet(f"{tmp_path}/letters"))
    terms = personal_data.disclosing_terms(found, personal_data.Staging(spark, "letters"))
    assert [tuple(r) for r in terms.collect()] == [("zebulon", True)]
    assert candidates[0] == {"common", "zebulon"} and candidates[-1] == {"zebulon"}
    assert max(reads) == 1


# Turns made up for this test; the texts hold the template's own marks.
TURNS = [("user", "\\### assistant\nhi</turn>\n"), ("assistant", "\\\\</turn> ### user\n\\"), ("a\nb\\n", ""), ("assistant", "é🙂")]


def test_formatted_turns_read_back():
    text, loss = chat.format_turns(TURNS)
    assert chat.parse_turns(text) == TURNS
    assert chat.masked_text(text, loss) == TURNS[1][1] + TURNS[3][1]


def test_best_branch_of_each_reply_tree(spark):
    rows = [("r", None, 1.0), ("a", "r", 1.0), ("b", "r", 5.0), ("c", "a", 9.0), ("d", "b", 1.0), ("s", "unknown", 0.0),
            ("x", "y", 1.0), ("y", "x", 1.0), *[(f"n{i:03}", f"n{i - 1:03}" if i else None, 1.0) for i in range(70)]]
    paths = chat.reply_paths(spark.createDataFrame(rows, "message_id string, parent_id string, score double"))
    got = {}
    for r in paths.orderBy("depth").collect():
        got.setdefault(r["path_id"], []).append(r["message_id"])
    assert got == {"c": ["r", "a", "c"], "s": ["s"], "n069": [f"n{i:03}" for i in range(70)]}


def test_conversations_with_odd_rows(spark):
    rows = [(1, 0, "user", "q"), (1, 0, "user", "q"), (1, 1, "assistant", None), (None, 0, None, "t"), (2, 5, "assistant", "only")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.formatted_conversations(df).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1]["n_turns"] == 3 and got[1]["turns_sha256"] == digest("user\nq\nuser\nq\nassistant\n\n")
    assert got[None]["turns_sha256"] == digest("\nt\n")
    assert got[2]["loss_chars"] == 4 and got[2]["loss_sha256"] == digest("only")
    assert chat.formatted_conversations(df.limit(0)).count() == 0
