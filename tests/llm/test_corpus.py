"""Corpus operators against brute force, exact round trips and held-out labels.

All rows are made up for the tests, personal data and insults included."""

from __future__ import annotations

import gzip
import os
import random
import re
import zlib
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from studyloom.llm import archives, simhash
from studyloom.llm.decontamination import contaminated_documents, without_contaminated
from studyloom.llm.embeddings import near_duplicate_vectors, recall
from studyloom.llm.jobs import document_toxicity
from studyloom.llm.packing import cut, load_encoder, pack_documents, plan_sequences
from studyloom.llm.quality import fit_rules, good_documents, text_statistics
from studyloom.llm.repeats import repeated_passages
from studyloom.llm.sharding import assign_shards
from studyloom.llm.surrogates import surrogate, with_surrogates
from studyloom.llm.toxicity import KINDS, Lexicon, clause_counts

DOCS = "doc_id long, text string, id string, component string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows and ids, and clashing column names."""
    rng = random.Random(5)
    base = words(rng, 80)
    rows = [(1, base), (1, base), (2, base.replace(" ", "\n")), (3, None), (4, ""), (None, base), (None, None),
            (5, words(rng, 30_000)), (6, "a"), (7, "\t "), (8, "héé ñ 漢字")]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_shards(spark, odd, empty):
    rows = assign_shards(odd, [1, 2, 0, 1]).collect()
    assert len(rows) == odd.count()
    assert all(r["shard"] != 2 and r["grown_shard"] in (r["shard"], 4) for r in rows)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert assign_shards(empty, [1.0]).count() == 0
    many = assign_shards(spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("").alias("text")), [1, 3])
    assert 0.73 < many.where("shard = 1").count() / 20_000 < 0.77


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    near = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(200):
        value = rng.choice(near)
        for bit in rng.sample(range(64), rng.randrange(1, 4)):
            value ^= 1 << bit
        near.append(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in set(near)]
    fingerprints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for bits in (0, 1, 2):
        root = {v: v for v in signed}

        def find(v, root=root):
            while root[v] != v:
                v = root[v]
            return v

        brute = {v: v for v in signed}
        for links, target in (([(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits], brute),
                              ([tuple(r) for r in simhash.near_links(fingerprints, bits).collect()], {v: v for v in signed})):
            root.update({v: v for v in signed})
            for a, b in links:
                x, y = sorted((find(a), find(b)))
                root[y] = x
            target.update({v: find(v) for v in signed})
            assert target == brute


def test_near_duplicate_rows(odd, empty):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    assert {r["component"] for r in rows if r["id"] in (1, 2)} == {1}
    assert {r["fingerprint"] for r in rows if r["id"] in (3, 4, 7)} == {0}
    kept = simhash.without_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == 5
    assert simhash.near_duplicates(empty).count() == simhash.without_near_duplicates(empty).count() == 0


def test_packing(odd, empty):
    rows = [r for r in pack_documents(odd, TOKENIZER, capacity=64).collect()]
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    encode = load_encoder(TOKENIZER)
    assert sum(r["length"] for r in rows) == sum(len(encode(r["text"] or "")) + 1 for r in odd.collect())
    assert pack_documents(empty, TOKENIZER).count() == 0
    assert cut(130, 64) == [(0, 2), (2, 64), (66, 64)]
    assert sum(n for _, n in plan_sequences({6: 10, 4: 10, 5: 4, 3: 3, 2: 6}, 10)) == 15


def test_encoder_gives_the_ids_of_the_tokenizer_file():
    from tokenizers import Tokenizer
    exact, encode = Tokenizer.from_file(TOKENIZER), load_encoder(TOKENIZER)
    for text in ("Hello, world's  end\n\n", "漢字 éà x", "<|endoftext|> a", " " * 5000 + "x", "", "1234 'll"):
        assert encode(text) == exact.encode(text, add_special_tokens=False).ids


def test_benchmark_items(spark, odd, empty):
    rng = random.Random(3)
    items = [(i, words(rng, n)) for i, n in enumerate((5, 12, 30, 60, 3))] + [(9, None), (10, "")]
    whole = items[2][1].split()
    rows = [(0, words(rng, 500) + " " + items[3][1].upper() + ", " + words(rng, 9)), (1, words(rng, 500)),
            (2, " ".join(whole[:26])), (3, " ".join(whole[:20])), (4, items[4][1]), (5, "x " + items[4][1])]
    items = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["id"], r["item_id"]) for r in contaminated_documents(docs, items, block_chars=100).collect()}
    assert found == {(0, 3), (2, 2), (4, 4)}
    assert {r["doc_id"] for r in without_contaminated(docs, items).collect()} == {1, 3, 5}
    assert without_contaminated(odd, items).count() == odd.count()
    assert contaminated_documents(empty, items).count() == contaminated_documents(odd, empty.selectExpr("doc_id item_id", "text")).count() == 0


def test_repeated_passages(spark, odd, empty):
    rng = random.Random(1)
    passages = [words(rng, n) for n in (50, 49, 51, 60, 120, 200)]
    rows, expected = [], set()
    for i in range(200):
        k, text = rng.randrange(12), words(rng, rng.randrange(150))
        if k < 6:
            text += " " + passages[k] + " " + words(rng, rng.randrange(150))
            expected |= {i} - ({i} if k == 1 else set())
        rows.append((i, text))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["id"] for r in found} == expected
    assert {r["id"] for r in repeated_passages(odd).collect()} == {1, 2, None}
    assert repeated_passages(empty).count() == 0


def test_repeated_line_is_found_whole(spark):
    rng = random.Random(7)
    run = " ".join([words(rng, 10)] * 60)
    rows = [(i, f"{words(rng, 20)} {run} {words(rng, 20)}") for i in range(2)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(0, 20, 600, 1), (1, 20, 600, 0)]


def test_short_repeats_among_many_of_the_same_seed(spark):
    # All texts share 30 words; pairs of them also the 25 words before, and no more after.
    rng = random.Random(8)
    middle, before = words(rng, 30), [words(rng, 25) for _ in range(60)]
    rows = [(i, f"{words(rng, 20)} {before[i % 60]} {middle} {words(rng, 40)}") for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    found = {tuple(r) for r in repeated_passages(table).collect()}
    assert found == {(i, 20, 55, (i + 60) % 120) for i in range(120)}


def test_surrogates(spark, odd, empty):
    text = "Mr. John Smith (jo@mail.com, +1 (907) 555-1190); Mrs. SMITH: 907-555-1190, card 4539578763621486, password=abc123def"
    rows = spark.createDataFrame([(1, text), (2, "jo@mail.com")], "doc_id long, text string")
    first, second = (r["text"] for r in with_surrogates(rows, "key").orderBy("doc_id").collect())
    assert not any(x in first for x in ("John", "Smith", "SMITH", "jo@mail", "555-1190", "4539578763621486", "abc123def"))
    assert second in first and first.startswith("Mr. ")
    surname = first.split(" ")[2]
    assert surname.upper() in first
    assert with_surrogates(odd, "key").exceptAll(odd).count() == 0 and with_surrogates(empty, "key").count() == 0


def test_whole_names_and_later_mentions(spark):
    # Invented people.
    text = ("Mr John Paul Smith met Mrs Smith-Jones, Mr O'Brien, Herr von der Leyden and Prof. Dr. Anna Keller. "
            "Later Keller wrote to John Smith and O'Brien's aunt; KELLER left. Kellerman stayed.")
    new = with_surrogates(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").first()["text"]
    assert not any(x in new for x in ("John", "Paul", "Smith", "Jones", "Brien", "Leyden", "Anna", "Keller ", "KELLER"))
    keller = new.split("Prof. Dr. ")[1].split(".")[0].split(" ")[1]
    assert f"Later {keller} wrote to" in new and f"{keller.upper()} left. Kellerman stayed." in new


def replaced(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in with_surrogates(rows, "key").orderBy("doc_id").collect()]


def test_people_keep_one_surrogate_of_their_own(spark):
    # Invented people.
    initials = [f"Mr {chr(65 + i)}. Smith" for i in range(26)]
    *new, both, plain = replaced(spark, *initials, "Mr John met Mr John Smith. J. left.", "Yesterday Anna Keller called; Keller is well.")
    assert len(set(new)) == 26 and not set(new) & set(initials)
    john = both.split()[1]
    assert both.split()[4] == john and "John" not in both
    assert f"Mr {john[0]}. " == new[ord("J") - 65][:6]
    assert "Anna" not in plain and "Keller" not in plain and plain.startswith("Yesterday ") and plain.endswith(" is well.")


def test_other_words_stay(spark):
    texts = ["Dr. The results are in.", "Sr Software Engineer", "Miss Universe", "version 1.2.3.4", "token: forward_pass",
             "order 1234 5678 9012 3456", "In 2019 Wall Street fell", "AB12 3456 7890 1234"]
    *same, brown = replaced(spark, *texts, "Mr Brown saw a Brown Bear in Brown County. Brown ran.")
    assert same == texts
    assert "a Brown Bear in Brown County. " in brown and brown.count("Brown") == 2


def test_numbers_dates_and_streets(spark):
    # Made-up numbers and addresses; the account number is a published example.
    account, social, born, later, street, strasse = replaced(
        spark, "DE89 3704 0044 0532 0130 00", "id 123-45-6789.", "born on 1980-02-29", "geboren am 01.03.1980", "at 12 Elm Tree Road,", "Lindenstraße 5")
    digits = account.replace(" ", "")
    assert account[:2] == "DE" and [len(p) for p in account.split()] == [4, 4, 4, 4, 4, 2] and "3704" not in account
    assert int(digits[4:] + "1314" + digits[2:4]) % 97 == 1
    assert re.fullmatch(r"id \d{3}-\d\d-\d{4}\.", social) and "123-45" not in social
    first, second = date.fromisoformat(born[-10:]), datetime.strptime(later[-10:], "%d.%m.%Y").date()
    assert born.startswith("born on ") and (second - first).days == 1 and first.year < 1980
    assert re.fullmatch(r"at \d\d [A-Z][a-z]+ Road,", street) and re.fullmatch(r"[A-Z][a-z]+straße \d", strasse) and "Linden" not in strasse


def test_surrogates_stay_distinct(spark):
    # So many first names that invented ones of the shortest form must collide.
    names = ["".join(chr(97 + i // 26 ** k % 26) for k in range(4)).capitalize() for i in range(3000)]
    rows = spark.createDataFrame([(i, f"Herr {n}") for i, n in enumerate(names)], "doc_id long, text string")
    first_try = spark.createDataFrame([(n.lower(),) for n in names], "v string").select(surrogate(F.lit("surname"), F.col("v"), "k", F.lit(0)))
    assert first_try.distinct().count() < 3000
    assert with_surrogates(rows, "k").select("text").distinct().count() == 3000


def test_quality(spark, odd, empty):
    rng = random.Random(4)
    rows = [(i, words(rng, 50), 1) if i % 3 else (i, words(rng, 50).replace(" ", "### "), 0) for i in range(300)]
    data = spark.createDataFrame(rows, "doc_id long, text string, label int").withColumn("statistics", text_statistics(F.col("text")))
    model = fit_rules(data.where("doc_id < 200"), trees=5)
    assert {r["label"] for r in good_documents(data.where("doc_id >= 200"), model, 0.5).collect()} == {1}
    assert good_documents(odd, model, 0.0).count() == odd.count()
    assert fit_rules(data.limit(0)).rules == [] and good_documents(empty, model, 0.5).count() == 0


def test_clauses():
    lexicon = Lexicon(["dolt$", "zorg"])
    counts = lambda text: {k: n for k, n in zip(KINDS, clause_counts(text, lexicon), strict=True) if n}
    assert counts("A dolt. You are a dolt! zorgish; doltish") == {"insult": 2, "aimed": 1}
    assert counts("I will hurt you. I hurt.") == {"threat": 1}
    assert counts("He is not a dolt. She said dolt") == {"denied": 1, "quoted": 1}
    assert counts("No, you dolt!") == {"aimed": 1}
    assert counts("You will be killed. You should be shot! They must all be hanged") == {"threat": 3}
    assert counts("Du wirst erschossen. Tu vas être tué.") == {"threat": 2}
    assert counts("He was killed. You will get one shot; you should know that he was shot") == {}
    assert counts("You will not be killed. She said you will be killed") == {"denied": 1, "quoted": 1}
    assert counts(None) == counts("") == {}


def test_toxicity_job_with_clashing_columns(spark, tmp_path):
    # Insulting and harmless texts, made up for the test.
    rng = random.Random(9)
    rows = [(i, f"you are a zorgish {words(rng, 5)}" if i % 2 else words(rng, 8), "x", 7) for i in range(120)]
    rows += [(200, None, "x", 7), (201, "", "x", 7)]
    spark.createDataFrame(rows, "doc_id long, text string, id string, label int").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, i % 2) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r["doc_id"]: r for r in document_toxicity(spark, str(tmp_path)).collect()}
    assert len(found) == 122 and found[200]["predicted"] == found[201]["predicted"] == 0
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in found.items())
    assert all(found[i]["predicted"] == i % 2 for i in range(120) if found[i]["held_out"])


def test_archive_folders_named_by_hadoop_urls():
    assert archives.arrow_url("s3a://bucket/a b") == "s3://bucket/a b"
    assert archives.arrow_url("dbfs:/tmp/a") == "/dbfs/tmp/a"
    assert archives.arrow_url("/tmp/a:b") == "/tmp/a:b" and archives.arrow_url("file:/tmp/a") == "file:/tmp/a"


def test_archives_round_trip(spark):
    pages = [(5, "http://a/é x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (7, "u", "x" * 5000), (7, "u", "x" * 5000), (None, "u", "\r\n\r\nWARC/1.1")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = archives.archive_pages(table, chunk_bytes=1000)
    folder = files.first()["path"].rsplit("/", 1)[0]
    chunks = archives.read_archives(files, folder, chunk_bytes=700).collect()
    ends = [c for c in chunks if c["last"]]
    assert sorted((c["record_id"] or 0, c["record_type"], c["refers_to"], c["bytes"]) for c in ends if c["record_id"] != 7) == [
        (0, "response", None, 12), (2, "response", None, 9), (3, "response", None, 0), (4, "revisit", 3, 0), (5, "revisit", 2, 9)]
    assert sorted(c["record_type"] for c in ends if c["record_id"] == 7) == ["response", "revisit"]
    assert b"".join(c["data"] for c in chunks if c["record_id"] == 7 and c["data"]) == b"x" * 5000
    assert gzip.open(files.first()["path"]).read(8) == b"WARC/1.1"
    assert archives.read_archives(archives.archive_pages(table.limit(0)), folder).count() == 0


def test_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base[rng.integers(0, 40, 500)] + 0.12 * rng.standard_normal((500, 16)), rng.standard_normal((300, 16))])
    labels = rng.integers(0, 3, len(vectors))
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    bad = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, rows[0][1], None), (904, [], 1)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    found = {r["id"]: r for r in near_duplicate_vectors(table).collect()}
    total = near.sum() - len(rows)
    assert sum(r["n_links"] for r in found.values()) >= 0.9 * total
    assert all(found[i]["n_links"] <= near[i].sum() - 1 for i in range(len(rows)))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _, _ in bad)
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_embeddings_link_dense_groups(spark):
    # Each vector has more near neighbours in its own group than a list holds.
    rng = np.random.default_rng(5)
    centres = np.zeros((2, 16))
    centres[0, 0], centres[1, :2] = 1, (0.95, 0.3122)
    vectors = np.repeat(centres, 70, axis=0) + 0.02 * rng.standard_normal((140, 16))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    assert near[:70, :70].all() and near[70:, 70:].all() and near[:70, 70:].any()
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r["id"]: (r["n_links"], r["component"]) for r in near_duplicate_vectors(table).collect()}
    assert found == {i: (near[i].sum() - 1, 0) for i in range(140)}


def test_recall_counts_vectors_not_links(spark):
    rows = [(True, 1, 1, 1, 5000), (False, 2, 2, 2, 1), (False, 3, 3, 4, 1)]
    assert recall(spark.createDataFrame(rows, "large boolean, id long, a long, b long, links long")) == 0.5
