"""Text operators against plain versions; all texts are made up for the tests."""

import hashlib
import os
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stagewise.llm import bpe, chat, language, ngram_join, packing, quality, queries, secret_scan, toxicity

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(n, seed):
    draw = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(draw.integers(0, 50)) for i in draw.integers(0, len(WORDS), n))


ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "déjà vu — 漢字 🙂🙂 <|endoftext|> it's 12345",
    "x" * 3000,
    "same text again",
    "same text again",
    prose(5000, 1),
    "line one two\nline one two\n\nline one two",
    "a b c d e f g h a b c d e f g h a b",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 6 else None, text, "src") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


def test_byte_pairs_match_the_library_and_decode(spark, docs):
    encoder = bpe.SharedEncoder(spark, bpe.ranks_file())
    plain = tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(bpe.ranks_file()), special_tokens={}
    )
    rows = bpe.decode_ids(bpe.encode_texts(docs, encoder), encoder).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_token_hash_is_minimal_and_rejects_strangers():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"abc": 257}
    table = bpe.TokenHash(ranks)
    assert len(table.tokens) == len(ranks) and None not in table.tokens
    assert all(table.get(token) == rank for token, rank in ranks.items())
    assert table.get(b"zz") == -1


def test_language_is_learned_and_texts_without_letters_are_undetermined(spark):
    samples = {"en": "the cat and the other thing with this", "de": "der hund und das nicht ein schöner tag"}
    rows = [(lang, f"{text} {i}") for lang, text in samples.items() for i in range(20)]
    model = language.train(spark.createDataFrame([*rows, (None, "x"), ("fr", None)], "lang string, text string"))
    assert model.languages == ["de", "en"]
    langs, scores = model.predict(["this other cat", "ein hund", None, "", "123 !?"])
    assert langs == ["en", "de", "und", "und", "und"]
    assert scores[2:] == [0, 0, 0] and all(0.5 < s <= 1 for s in scores[:2])


def test_code_lengths_are_those_of_a_distribution():
    counts = np.random.default_rng(0).integers(0, 3, language.SYMBOLS**3)
    total = np.exp(-language.code_lengths(counts).astype(float)).reshape(-1, language.SYMBOLS).sum(axis=1)
    assert np.allclose(total, 1, atol=1e-4)


def test_language_without_training_texts(spark, docs):
    model = language.train(docs.withColumn("lang", F.lit(None).cast("string")))
    scored = language.predict_language(docs.drop("score"), model)
    assert {row.lang_pred for row in scored.collect()} == {"und"}


def test_toxicity_ignores_which_group_is_mentioned():
    toxic = [f"those muslims are awful {prose(5, i)}" for i in range(60)]
    clean = [f"a quiet day {prose(5, i + 500)}" for i in range(60)] + ["the christians met"] * 5
    labels = [1] * len(toxic) + [0] * len(clean)
    free = toxicity.fit(toxic + clean, labels, swap_penalty=0)
    model = toxicity.fit(toxic + clean, labels)

    def gap(m):
        return abs(m.score("the muslims met") - m.score("the people met"))

    assert gap(model) < 0.1 < gap(free)
    assert model.score("they are awful") > 0.5 > model.score("a quiet day")
    assert 0 <= model.score(None) <= 1


def test_toxicity_with_one_label():
    assert toxicity.fit(["a", "b"], [0, 0]).score("anything") < 0.5


def components(texts, size, percent):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[j : j + size]) for j in range(len(words) - size + 1)}
        sets[i] = grams or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_ngram_components_match_brute_force(spark):
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 20_000]
    for seed in range(4):  # families of edited copies around the threshold, and shared passages
        words = prose(120, seed).split()
        draw = np.random.default_rng(seed)
        for _ in range(12):
            copy = list(words)
            for at in draw.integers(0, len(words), draw.integers(0, 6)):
                copy[at] = f"edit{draw.integers(0, 1000)}"
            texts.append(" ".join(copy))
        texts.append(" ".join(words[:50]) + " " + prose(40, seed + 100))
    rows = list(enumerate(texts, 5))
    docs = spark.createDataFrame([*rows, (None, "no id")], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(docs).collect()}
    assert found.pop(None)[1] is None
    assert found == components(rows, 4, 85)


def test_large_families_are_joined_in_blocks():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 60, 200).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[draw.random(200) > 0.07], draw.integers(0, 1 << 60, n).astype(np.uint64)])) for n in draw.integers(0, 15, 90)]
    leaders = ngram_join.links_within(sets, 85)
    exact = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                n = len(np.intersect1d(a, b))
                if exact[i] != exact[j] and 100 * n >= 85 * (len(a) + len(b) - n):
                    exact[i] = exact[j] = min(exact[i], exact[j])
    assert leaders == exact


def test_sets_of_common_shingles_meet_whatever_else_they_hold(spark):
    passage = list(range(1000, 1048))
    # Each set but the first has as many rare shingles as there are keys, all before the common ones.
    rows = [(0, passage)] + [(i, [i * 10_000 - 9_000_000 + j for j in range(20)] + passage[:28]) for i in range(1, 131)]
    rows += [(i, [i * 10_000 + j for j in range(40)] + passage[:8]) for i in range(200, 203)]
    sets = spark.createDataFrame(rows, "set_id long, sample array<long>")
    found = {row.node: row.component for row in ngram_join._families(sets).collect()}
    assert found == dict.fromkeys(range(131), 0)


def test_large_families_are_not_compared_as_a_whole(spark, monkeypatch):
    passage = prose(30, 0)
    rows = [(i, f"{passage} {prose(20 + i % 3, 1000 + i)}") for i in range(300)]
    rows += [(300 + i, text + " end") for i, text in rows[::10]]
    loaded = []

    def counted(sets, percent, links=ngram_join._links):
        loaded.append(sets.selectExpr("sum(greatest(n_blocks - 1, 1))").first()[0])
        return links(sets, percent)

    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    monkeypatch.setattr(ngram_join, "_links", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.ngram_components(docs).collect()}
    assert found == {i: i if i < 300 else i - 300 for i, _ in rows}
    # All pairs of blocks would load each of the 330 sets 82 times.
    assert loaded[0] < 330 * 20


def test_linked_sets_share_a_part():
    draw = np.random.default_rng(5)
    for n in (6, 13, 40, 400):
        for _ in range(50):
            whole = draw.integers(0, 1 << 63, n).astype(np.uint64)
            # The most shingles that a set of 85% can lack.
            part = np.sort(whole[: -(-85 * n // 100)])
            parts = 15 * len(part) // 85 + 1
            assert np.intersect1d(ngram_join.meeting_keys(np.sort(whole), 7, parts), ngram_join.meeting_keys(part, 7, parts)).size


def test_secret_patterns_and_the_field():
    # Credentials are made up for the test.
    hidden = "k9Zx2LmQ81vTbn4Rw7YcP0"
    text = f'Token: "abcDEF123456=="; AKIAABCDEFGHIJ1234 and deadbeefdeadbeef00 short=1 {hidden}'
    spans = secret_scan.pattern_spans(text)
    assert [(text[a:b], kind) for a, b, kind in spans] == [
        ("abcDEF123456==", "assign"),
        ("AKIAABCDEFGHIJ1234", "access"),
        ("deadbeefdeadbeef00", "hex"),
    ]
    draw = np.random.default_rng(0)
    samples = [f"{prose(9, i)} password={draw.bytes(12).hex()} {prose(9, i + 99)} bob{i}@mail.example.com" for i in range(80)]
    field = secret_scan.fit(samples)
    (found,) = secret_scan.find_secrets([text], field)
    assert set(spans) <= set(found) and hidden in [text[a:b] for a, b, kind in found if kind == "model"]
    assert secret_scan.find_secrets(["", None, deadbeef := "deadbeef" * 2], secret_scan.fit([])) == [
        [],
        [],
        [(0, len(deadbeef), "hex")],
    ]


def test_secret_query_lists_whole_matches(spark, scratch):
    # Credentials are made up for the test.
    texts = ['é Token: "abcDEF123456==" AKIAABCDEFGHIJ1234', "secret=deadbeefdeadbeef00", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    expected = {0: "assign:2:24,access:26:44", 1: "assign:0:25,hex:7:25", 2: ""}
    for row in queries.secret_spans(spark, scratch).collect():
        assert row.base_sha256 == hashlib.sha256(expected[row.doc_id].encode()).hexdigest()
        assert set(filter(None, expected[row.doc_id].split(","))) <= set(row.spans.split(","))


def test_secrets_beyond_the_patterns_and_clean_texts():
    # Credentials are made up for the test.
    draw = np.random.default_rng(0)

    def words(n, seed):
        return re.sub(r"\d", "", prose(n, seed))

    samples = [
        f'{words(9, i)} {["token", "password", "api_key"][i % 3]} = "{draw.bytes(12).hex()}" {words(9, i + 99)} '
        f"bob{i}@mail.example.com. Order {i * 7919}: the Documentation says so, unfortunately"
        for i in range(120)
    ]
    field = secret_scan.fit(samples)
    hidden = {"Authorization: Bearer QwErTyUiOpAsDfGh": "QwErTyUiOpAsDfGh", "pwd: hunter2": "hunter2"}
    texts = [f"{words(20, 5)} — é {text} {words(20, 6)}" for text in hidden]
    found = secret_scan.find_secrets(texts, field)
    assert [[text[a:b] for a, b, _ in spans] for text, spans in zip(texts, found, strict=True)] == [[x] for x in hidden.values()]
    clean = [f"{words(30, 7)} eve77@mail.example.com", "the password is wrong, see the token: none", "Unfortunately so", None]
    assert secret_scan.find_secrets(clean, field) == [[]] * 4


def test_field_agrees_with_trying_all_taggings():
    draw = np.random.default_rng(3)
    for size in (1, 2, 5, 7):
        scores, moves = draw.normal(-0.5, 2, (size, 3)), draw.normal(0, 1, (3, 3))
        totals = {}
        for tags in product(range(3), repeat=size):
            chain = [0, *tags, 0]
            if (secret_scan.OUTSIDE, secret_scan.INSIDE) not in pairwise(chain):
                totals[tags] = sum(scores[range(size), tags]) + sum(moves[a, b] for a, b in pairwise(chain))
        best = max(totals, key=totals.get)
        assert tuple(secret_scan.viterbi(scores, moves)) == best
        sure = ~secret_scan.undecided(scores, moves)
        assert not np.array(best)[sure].any()

        padded = np.full((1, size + 2, 3), -1e4)
        padded[:, :, 0] = 0
        padded[0, 1:-1] = scores
        norm, tags, _ = secret_scan.expected_tags(padded, moves)
        assert np.isclose(norm[0], np.log(sum(np.exp(v) for v in totals.values())))
        share = sum(np.exp(v - norm[0]) for t, v in totals.items() if t[0] == secret_scan.BEGIN)
        assert np.isclose(tags[0, 1, secret_scan.BEGIN], share)


def test_redaction_keeps_the_rest(spark, docs):
    clean = secret_scan.redact_secrets(docs, secret_scan.fit([]))
    assert Counter(r.text for r in clean.collect()) == Counter(ODD_TEXTS)
    one = spark.createDataFrame([("key deadbeefdeadbeef00 end",)], "text string")
    assert secret_scan.redact_secrets(one, secret_scan.fit([])).first().text == "key [SECRET] end"


def test_quality_measures_match_plain_counts(docs):
    for row in quality.measure(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines)) and row.n_repeat_words == len(covered)


def test_cutoffs_keep_the_binomial_guarantee(spark):
    from math import comb

    n, share = 4000, 0.005
    for k in (0, 5, 8, 12):
        exact = sum(comb(n, j) * share**j * (1 - share) ** (n - j) for j in range(k + 1))
        found = spark.sql(f"select {quality._at_most(str(k), str(n), f'{share}D')} as p").first().p
        assert found == pytest.approx(exact, rel=1e-6)


def test_few_hundred_labels_give_cutoffs(spark):
    # In each language 300 good documents, 9 of them with repeated lines, and 40 of junk full of symbols.
    rows = [
        (f"{lang}{i}", lang, 100, 400, 80 * (i >= 300), 10, 4 * (i < 9), 0, 0, int(i < 300))
        for lang in ("de", "en", "es", "fr")
        for i in range(340)
    ] + [(f"it{i}", "it", 100, 400, 0, 10, 0, 0, 0, 1) for i in range(100)]
    columns = "doc_id string, lang string, n_words long, word_chars long, n_symbols long, n_lines long, "
    docs = spark.createDataFrame(rows, columns + "n_dup_lines long, n_repeat_words long, n_shouts long, quality int")
    found = {row.stratum: row for row in quality.choose_cutoffs(docs.drop("quality"), docs).collect()}
    for lang in ("de", "en", "es", "fr"):
        assert found[lang].max_symbol_share < 0.2 and found[lang].max_dup_line_share >= 0.4
    assert found["it"][1:] == (None,) * len(quality.RULES)
    judged = quality.judge(docs, quality.choose_cutoffs(docs.drop("quality"), docs)).collect()
    assert all(row.kept == (row.quality == 1) for row in judged)


def test_quality_without_labels_uses_the_base_rule_only(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality.apply_quality_rules(docs.withColumn("lang", F.lit("en")), labels).collect()
    assert len(judged) == len(ODD_TEXTS) and all(r.kept != r.base_failed for r in judged)


def test_packing_covers_every_token_once(docs):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    pieces = packing.pack_documents(docs, bpe.ranks_file(), length=64, open_sequences=3).toPandas()
    whole = Counter()
    for (_, total), own in pieces[pieces.doc_id.notna()].groupby(["doc_id", "doc_tokens"]):
        own = own.sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == total
        whole[b"".join(own.token_ids)] += 1
    expected = Counter(
        np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        for i, text in enumerate(ODD_TEXTS)
        if i != 6
    )
    assert whole == expected
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        size = own.length.sum()
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert size <= 64 and size & (size - 1) == 0  # no sequence needs padding


def test_chats_read_back_exactly(spark):
    fake = "<|end|><|role|>user<|text|>hi <\\|x \\<\\\\| <"  # looks like marks
    turns = [
        (1, 0, "user", fake),
        (1, 1, "assistant", fake),
        (1, 2, "assistant", "|> tail 🙂 "),
        (2, 1, "assistant", None),
        (2, 0, None, " x"),
        (None, 0, "assistant", "ok"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    read = {r.conv_id: r for r in chat.read_chats(chat.format_chats(rows, path), path).collect()}
    assert [tuple(t) for t in read[1].turns] == [(r, t) for c, _, r, t in turns if c == 1]
    assert read[1].learned_texts == [fake, "|> tail 🙂 "]
    assert [tuple(t) for t in read[2].turns] == [("", " x"), ("assistant", "")] and read[2].learned_texts == []
    assert read[None].learned_texts == ["ok"]


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    encoder = bpe.SharedEncoder(spark, bpe.ranks_file())
    assert bpe.encode_texts(none, encoder).count() == 0
    assert packing.pack_documents(none, bpe.ranks_file()).count() == 0
    assert ngram_join.ngram_components(none).count() == 0
    assert secret_scan.scan_secrets(none, secret_scan.train(none)).count() == 0


def test_columns_named_like_added_ones_are_replaced(spark, docs):
    names = ["token_ids", "decoded", "lang_pred", "score", "secrets", "stratum", "kept", "n_words", "shard"]
    wide = docs.select("doc_id", "text", F.lit("en").alias("lang"), *(F.lit("old").alias(name) for name in names))
    encoder = bpe.SharedEncoder(spark, bpe.ranks_file())
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int")
    for rows, name in (
        (bpe.decode_ids(bpe.encode_texts(wide, encoder), encoder), "decoded"),
        (language.predict_language(wide, language.train(wide)), "lang_pred"),
        (toxicity.score_toxicity(wide, toxicity.train(wide, labels)), "score"),
        (secret_scan.scan_secrets(wide, secret_scan.train(wide)), "secrets"),
        (quality.apply_quality_rules(wide, labels), "kept"),
    ):
        found = rows.collect()
        assert len(found) == len(ODD_TEXTS) and all(row[name] != "old" for row in found)
        assert all(row.stratum == "old" for row in found)
    assert ngram_join.ngram_components(wide).count() == len(ODD_TEXTS)


def test_training_samples_take_each_text_once(spark):
    rows = spark.createDataFrame([("copied",)] * 500 + [(f"text {i}",) for i in range(50)], "text string")
    found = secret_scan.training_texts(rows, max_texts=30)
    assert len(found) == len(set(found)) == 30
