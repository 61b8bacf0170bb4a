"""Text corpus operators against brute force, exact round trips and the libraries they must agree with.

All texts, addresses and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import bz2
import gzip
import io
import os
import random
import urllib.parse
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnscope.llm import (
    components,
    exact_dedup,
    jaccard,
    mixing,
    quality_rules,
    secrets,
    sentencepiece,
    sharding,
    token_counts,
    toxicity,
    url_rules,
)
from churnscope.llm.words import shingle_hashes
from churnscope.sources.tables import new_run_dir

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
ODD = [None, "", " ", "\n\t\x0b", "a", "Ünïcode ☃ 𝒳 ​", "don't  stop\r\n\r\n", "x" * 3000, "0 1  22   333", "\x85\xa0\x1c."]


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(n))


def texts(spark, rows: list, extra: bool = True):
    """Rows of (doc_id, text, source), with columns whose names operators might use themselves."""
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return df.withColumns({"size": F.lit(1), "rank": F.lit(2), "n": F.lit(3)}) if extra else df


@needs_tokenizers
def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    rng = random.Random(1)
    noise = ["".join(rng.choice("aé🙂 \n'st1٣我 |<>") for _ in range(60)) for _ in range(200)]
    given = [*ODD, "aaaa" * 50, "one<|endoftext|>two", *noise]
    df = texts(spark, [(i, t, "s") for i, t in enumerate(given)])
    got = {r.doc_id: r.n_tokens for r in token_counts.with_token_counts(df, path).collect()}
    library = Tokenizer.from_file(path)
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(given)}
    assert token_counts.with_token_counts(df.limit(0), path).collect() == []


@needs_tokenizers
def test_sentencepiece_ids_equal_the_library_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    given = [*ODD, "Plain words, twice. Plain words, twice.", "▁ marks ▁▁"]
    rows = sentencepiece.encoded_documents(texts(spark, [(i, t, "s") for i, t in enumerate(given)]), path).collect()
    library = SentencePieceProcessor(model_file=path)
    assert {r.doc_id: r.token_ids for r in rows} == {i: library.encode(t or "") for i, t in enumerate(given)}
    assert next(r for r in rows if r.doc_id == len(ODD)).round_trip
    encoded = spark.createDataFrame([(1, library.encode("Some text.")), (2, None)], "doc_id long, token_ids array<int>")
    decoded = sentencepiece.with_decoded_text(encoded, path).collect()
    assert {r.doc_id: r.decoded for r in decoded} == {1: "Some text.", 2: ""}


def test_sentencepiece_character_maps_equal_the_library():
    from sentencepiece import SentencePieceProcessor, SentencePieceTrainer

    rng = random.Random(9)
    given = ["vie\u0302\u0323t nam", "vie\u0323\u0302t", "ﬁne  ①２ ｶﾞ", " a\u3000b\t", "", "e\u0301\u0323 ▁ x"]
    lines = [words(rng, 20) for _ in range(200)] + ["việt nam viêt viet é ẹ fine 12 ガ"] * 20
    for kind in ("bpe", "unigram"):
        model = io.BytesIO()
        SentencePieceTrainer.train(
            sentence_iterator=iter(lines), model_writer=model, vocab_size=120, model_type=kind,
            normalization_rule_name="nmt_nfkc", minloglevel=2,
        )
        library = SentencePieceProcessor(model_proto=model.getvalue())
        assert sentencepiece.PieceEncoder(model.getvalue()).encode(given) == library.encode(given)


def test_sentencepiece_refuses_user_defined_pieces():
    from sentencepiece import SentencePieceTrainer

    model = io.BytesIO()
    SentencePieceTrainer.train(
        sentence_iterator=iter([words(random.Random(9), 20)] * 50), model_writer=model, vocab_size=30,
        user_defined_symbols=["<sep>"], minloglevel=2,
    )
    with pytest.raises(ValueError, match="<sep>"):
        sentencepiece.PieceEncoder(model.getvalue())


def test_shards_have_equal_rows_and_the_mixture(spark):
    rows = [(i, f"t{i % 50}", "big" if i % 3 else "small") for i in range(900)] + [(5, "t5", None)] * 7
    got = sharding.assign_shards(texts(spark, rows), "source", ["doc_id", "text"], shards=8, seed=3).collect()
    slots = {k: sorted(r.slot for r in got if r.shard == k) for k in range(8)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(got) == 907
    small = Counter(r.shard for r in got if r.source == "small")
    assert max(small.values()) - min(small.values()) <= 2
    assert sharding.assign_shards(texts(spark, []), "source", ["doc_id"], shards=8).collect() == []


def test_columns_of_the_caller_survive_ranking(spark):
    inside = ["rank", "group_rows", "_shard", "_at", "_part", "_source", "_tie", "a.b"]
    named = [F.concat(F.lit(f"{c} "), F.col("doc_id").cast("string")).alias(c) for c in inside]
    rows = [(i, None if i % 5 == 0 else "t", "ab"[i % 2]) for i in range(40)] + [(None, "t", None)] * 2
    df = texts(spark, rows, extra=False).select("*", F.lit(2).cast("long").alias("size"), *named)
    clashing = df.withColumns({c: F.lit("old") for c in ("Shard", "slot", "target", "copies", "source_size")})
    shards = sharding.assign_shards(clashing, "source", ["doc_id", "text"], shards=4)
    mix = mixing.mix_sources(clashing)
    for got, added in ((shards, ["shard", "slot"]), (mix, ["source_size", "target", "copies"])):
        assert got.columns == [c for c in clashing.columns if c.lower() not in added] + added
        found = got.collect()
        assert len(found) == 42 and "old" not in {r[c] for r in found for c in added}
        assert all(r[c] == (None if r.doc_id is None else f"{c} {r.doc_id}") for r in found for c in inside)


def test_secrets_are_found_below_encodings(spark):
    plain = 'x api_key = "abcdef123456" y'
    key = "AKIA" + "ABCDEFGH12345678"
    packed = base64.b64encode(gzip.compress(f"note {key} end".encode())).decode()
    nested = urllib.parse.quote(urllib.parse.quote("token=", safe="") + "zzzzzz99", safe="")
    given = [plain, f"see {packed} there", nested, "password: abc", None, "", "%25" * 50, "A" * 5000]
    df = texts(spark, [(i, t, "s") for i, t in enumerate(given)])
    got = {r.doc_id: r.r for r in df.select("doc_id", secrets.secret_report("text").alias("r")).collect()}
    assert (got[0].n_assign, got[0].spans) == (1, f"assign:2:{len(plain) - 3}")
    assert got[1].n_access == 0 and got[1].spans == f"access:4:{4 + len(packed)}"
    assert got[2].n_assign == 0 and got[2].spans.startswith("assign:0:")
    assert all(got[i].spans == "" for i in range(3, 8))


def test_secrets_are_reported_at_every_place_that_holds_them():
    secret = b"token=abcdef123456"
    run, packed = base64.b64encode(secret).decode(), base64.b64encode(gzip.compress(secret)).decode()
    text = f"{run} and {packed} and {run}"
    second = len(run) + 5
    third = second + len(packed) + 5
    places = {(0, 0, len(run)), (second, 0, second + len(packed)), (third, 0, len(text))}
    assert secrets.scan(text) == (places, 0)


def test_secrets_are_found_below_any_number_of_escapes():
    for deep in ("%" + "25" * 100_000 + "3D", r"\u005c" + "u005c" * 100_000 + "u003d", "%" + "25" * 7 + "3D"):
        text = f"é token{deep}abcdef12345 end"
        assert secrets.scan(text)[0] == {(2, 0, len(text) - 4)}
    escaped = "token=abcdef12345 é"
    for _ in range(1200):  # every level also escapes a letter, so none can be skipped
        escaped = escaped.replace("%", "%25", 1) if "%" in escaped else escaped.replace("=", "%3D")
    assert secrets.scan(f"x {escaped}")[0] == {(2, 0, len(escaped))}


def test_secrets_are_found_in_wrapped_base64():
    rng = random.Random(7)
    key = "AKIA" + "ABCDEFGH12345678"
    packed = base64.encodebytes(gzip.compress(f"{words(rng, 300)} {key} end".encode())).decode().strip()
    across = base64.encodebytes(b"." * 50 + key.encode() + b"." * 9).decode().strip()
    assert packed.count("\n") > 5 and across.count("\n") == 1
    for run in (packed, across, packed.replace("\n", "\r\n  ")):
        assert secrets.scan(f"see {run} there")[0] == {(4, 1, 4 + len(run))}
    values = [base64.b64encode(f"token=abcdef12345{i}".encode()).decode() for i in range(3)]
    assert secrets.scan("\n".join(values))[0] == {(25 * i, 0, 25 * i + 24) for i in range(3)}


def test_secrets_are_found_in_compressed_data_of_any_size():
    secret = b"token=abcdef123456"
    rng = random.Random(8)
    noise = rng.randbytes(2_000_000)
    members = gzip.compress(b"first, ") + gzip.compress(b"second, ") + gzip.compress(secret)
    inner = base64.encodebytes(gzip.compress(noise + b", " + secret))
    for data in (
        gzip.compress(b"\0" * 70_000_000 + secret),
        bz2.compress(b"some words, " * 200_000 + secret + b", more" * 200_000),
        gzip.compress(b"x" * (2**20 - 9) + b" " + secret),
        members,
        gzip.compress(gzip.compress(members)),
        gzip.compress(b'{"file": "' + inner + b'"}'),
        gzip.compress(b'{"file": "' + inner.replace(b"\n", b"") + b'"}'),
    ):
        run = base64.b64encode(data).decode()
        assert secrets.scan(run) == ({(0, 0, len(run))}, 0)


def repeated_words(text: str) -> int:
    w = (text or "").split()
    windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    found = Counter(windows)
    return len({i + k for i, x in enumerate(windows) if found[x] > 1 for k in range(5)})


def test_text_statistics_and_rules(spark):
    rng = random.Random(2)
    fine = [words(rng, rng.randrange(20, 60)) for _ in range(300)]
    bad = [" ".join(w + "###" for w in words(rng, 30).split()) for _ in range(100)]
    loops = [words(rng, 7) + " " + " ".join([words(rng, 6)] * 3) + "\nsame\nsame\n\n" for _ in range(20)]
    given = fine + bad + loops + [None, "", "a b c d e a b c d e"]
    df = texts(spark, [(i, t, "s") for i, t in enumerate(given)])
    counted = quality_rules.with_text_statistics(df)
    got = {r.doc_id: r for r in counted.collect()}
    assert {i: got[i].n_repeat_words for i in got} == {i: repeated_words(t) for i, t in enumerate(given)}
    assert got[400].n_dup_lines == 1 and got[300].n_symbols == 90
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(400)] + [(None, 1)], "doc_id long, quality int")
    rules = quality_rules.learn_rules(counted, labels)
    verdicts = {r.doc_id: r for r in quality_rules.judged(counted, rules).collect()}
    assert all(verdicts[i].kept for i in range(300)) and not any(verdicts[i].kept for i in range(300, 400))
    assert verdicts[420].base_failed and not verdicts[420].kept
    assert quality_rules.learn_rules(counted, labels.limit(0)) == []


def test_toxicity_sees_through_disguise(spark):
    rng = random.Random(4)
    clean = [words(rng, 40) + " gronkfish stew" for _ in range(60)]
    toxic = [words(rng, 20) + " gronk " + words(rng, 20) for _ in range(60)]
    df = texts(spark, [(i, t, "s") for i, t in enumerate(clean + toxic)])
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(120)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(df, labels)
    new = ["you GR0NK you", "a grоnk, really", "some gronkfish stew", "nothing here", None, "", "z " * 20000]
    scored = toxicity.with_toxicity(texts(spark, [(i, t, "s") for i, t in enumerate(new)]), lexicon)
    got = {r.doc_id: r.toxicity for r in scored.collect()}
    assert got[0] > 0.5 and got[1] > 0.5 and all(got[i] < 0.5 for i in range(2, 7))
    assert toxicity.learn_lexicon(df, labels.limit(0)) == toxicity.Lexicon({})


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, words(rng, rng.randrange(1, 40)), ["a", "b", "c", None][min(i % 6, 3)]) for i in range(1200)]
    sized = texts(spark, rows, extra=False).select("doc_id", "source", F.size(F.split("text", " ")).cast("long").alias("size"))
    got = mixing.mix_sources(sized).collect()
    again = mixing.mix_sources(sized.repartition(5)).collect()
    assert {(r.doc_id, r.copies) for r in got} == {(r.doc_id, r.copies) for r in again}
    for source in ("a", "b", "c", None):
        mine = [r for r in got if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in mine) - mine[0].target) <= 80
        assert mine[0].target <= 2 * mine[0].source_size
    assert max(r.copies for r in got) <= 2
    taken = mixing.mixed_documents(texts(spark, rows))
    assert taken.columns == texts(spark, rows).columns and taken.count() == sum(r.copies for r in got)
    assert mixing.mix_sources(sized.limit(0)).collect() == []


def brute_force_groups(rows: list) -> dict:
    """Smallest id that links of three quarters lead to, for each id."""
    sets = [set(shingle_hashes(t, 5).tolist()) for _, t, _ in rows]
    root = {i: i for i in range(len(rows))}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    first = {}
    for i, (doc_id, _, _) in enumerate(rows):
        first[find(i)] = min(first.get(find(i), doc_id), doc_id)
    return {doc_id: first[find(i)] for i, (doc_id, _, _) in enumerate(rows)}


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(6)
    given = [*ODD, "a b c", "A  b\nc", "a b c d"]
    for _ in range(12):
        base = words(rng, rng.randrange(5, 120)).split()
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(99)}"
            given.append(" ".join(copy))
    rng.shuffle(given)
    rows = [(i, t, "s") for i, t in enumerate(given)]
    got = jaccard.near_duplicate_groups(texts(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == (expected := brute_force_groups(rows))
    kept = jaccard.keep_one_of_each_group(texts(spark, [*rows, (None, "a b c", "s")])).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(set(expected.values()))
    assert jaccard.near_duplicate_groups(texts(spark, [])).collect() == []


def test_copies_just_too_different_are_not_paired_with_the_whole_group(spark):
    rng = random.Random(3)
    source = words(rng, 400).split()

    def copy(edits: dict[int, str]) -> str:
        return " ".join(edits.get(10 * (i // 10), w) if i % 10 == 5 else w for i, w in enumerate(source))

    close = [copy({})] + [copy({10 * rng.randrange(40): f"close{i}"}) for i in range(20)]
    far = []
    for i in range(10):
        places = [10 * p for p in rng.sample(range(40), 20)]
        shared = {p: f"both{i}" for p in places[:6]}
        far += [copy(shared | {p: f"far{i}-{p}" for p in own}) for own in (places[6:13], places[13:])]
    rows = [(i, t, "s") for i, t in enumerate(close + far)]
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicate_groups(texts(spark, rows)).collect()}
    assert got == {i: 0 if i < len(close) else i for i in range(len(rows))}

    sets = jaccard.shingle_sets(texts(spark, rows), 5, "all").withColumnsRenamed({"set_key": "node", "n_shingles": "n"})
    first = sets.where("doc_id = 0").first().node
    roots = sets.select("node", F.when(F.col("doc_id") < len(close), first).otherwise(F.col("node")).alias("root"))
    pairs = jaccard.remaining_pairs(jaccard.search_keys(sets).join(roots, "node"))
    assert pairs.count() < len(rows)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.root for r in components.component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_exact_dedup_remembers_earlier_batches(spark):
    first = texts(spark, [(1, "Same", "s"), (2, "sAME", "s"), (3, None, "s"), (4, "", "s"), (5, "ÄB", "s"), (6, "äb", "s")])
    folder = new_run_dir(spark, "test-digests")
    kept = exact_dedup.keep_one_copy(first, exact_dedup.DigestIndex(spark, folder, buckets=4))
    assert kept.columns == first.columns and sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6]
    second = texts(spark, [(9, "same", "s"), (8, "new", "s"), (8, "new", "s")])
    kept = exact_dedup.keep_one_copy(second, exact_dedup.DigestIndex(spark, folder, buckets=4))
    assert [r.doc_id for r in kept.collect()] == [8]


def test_address_rules_and_templates(spark):
    given = [
        ("https://A.Example.org/es/1", "example.org/es/", "block"),
        ("http://x.example.org/en/12?q#f", "example.org/en/1", "block"),
        ("http://x.example.org/en/2", "org/", "allow"),
        ("http://notexample.org/es/1", "org/", "allow"),
        ("http://org", None, "allow"),
        ("no address", None, "allow"),
        (None, None, "allow"),
    ]
    spam = [(f"http://spam.com/{'de' if i % 9 else 'en'}/{i}", None, None) for i in range(400)]
    pages = spark.createDataFrame([(i, u, "x") for i, (u, _, _) in enumerate(given + spam)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_rules.judged_addresses(pages).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(7)] == [(rule, verdict) for _, rule, verdict in given]
    assert (got[0].host, got[0].path, got[6].host) == ("a.example.org", "/es/1", "")
    unlabelled = [got[7 + i] for i in range(0, 400, 9)]
    assert {r.template for r in unlabelled} == {"/en/*"} and {r.verdict for r in unlabelled} == {"block"}
    assert url_rules.judged_addresses(pages.limit(0)).collect() == []


def test_small_sections_of_a_large_host_keep_their_names(spark):
    paths = [f"fr/{i}" for i in range(2400)] + [f"de/{i}" for i in range(20)]
    undecided = [f"section{i % 100}/{i}" for i in range(1580)]
    given = [(i, f"http://large.com/{path}") for i, path in enumerate(paths + undecided)]
    got = url_rules.judged_addresses(spark.createDataFrame(given, "page_id long, url string")).collect()
    assert Counter((r.template, r.verdict) for r in got) == {
        ("/fr/*", "allow"): 2400,
        ("/de/*", "block"): 20,
        ("/section0#100/*", "allow"): 1580,
    }


def test_templates_tell_deep_branches_apart(spark):
    rules = (url_rules.Rule("block", "com", "/a/b/c/d/bad/1"), url_rules.Rule("allow", "com", "/a/b/c/d/good/1"))
    paths = [f"{name}/{k}-{i}" for name, n in (("bad", 50), ("good", 500)) for k in (1, 2) for i in range(n)]
    given = [(i, f"http://deep.com/a/b/c/d/{path}") for i, path in enumerate(paths)]
    pages = spark.createDataFrame(given, "page_id long, url string")
    got = url_rules.judged_addresses(pages, rules).collect()
    assert Counter((r.template, r.verdict) for r in got) == {
        ("/a/b/c/d/bad/*", "block"): 100,
        ("/a/b/c/d/good/*", "allow"): 1000,
    }


def test_long_addresses_keep_their_common_segments(spark):
    deep = "/".join(f"s{i}" for i in range(60))
    given = [f"http://long.com/{deep}/{i}/end" for i in range(5)] + [f"http://long.com/{deep}", "http://long.com/s0/other/x"]
    given += [f"http://users.com/user/{i}/photos" for i in range(9)] + [f"http://few.com/{deep}"] * 4
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    got = [r.template for r in url_rules.judged_addresses(pages).orderBy("page_id").collect()]
    assert got[:7] == [f"/{deep}/*/end"] * 5 + [f"/{deep}", "/s0/*/*"]
    assert got[7:] == ["/user/*/photos"] * 9 + ["/*" * 60] * 4
