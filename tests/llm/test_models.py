"""Held-out accuracy of the text models, certified quality rules, source mixing and archives, on made-up rows."""

import random
import re
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from math import comb, exp, lgamma, log

import numpy as np
import pyarrow as pa
from corpus import SCHEMA, rows
from pyspark.sql import functions as F

from paddock.llm import language, toxicity
from paddock.llm.mixing import mix_sources, mixed_documents
from paddock.llm.quality import binomial_tail, quality_rules
from paddock.llm.tables import shared_folder
from paddock.llm.warc import capture_histories, merge_runs, read_archives, url_key, write_archives


def test_language_of_unseen_texts(spark):
    rnd = random.Random(4)
    parts = {"aa": "the ing and ou th er".split(), "bb": "der ung sch ein ü ver".split()}
    made = [(" ".join("".join(rnd.choices(parts[k], k=2)) for _ in range(20)), k) for k in ("aa", "bb") for _ in range(80)]
    rnd.shuffle(made)
    model = language.train(spark.createDataFrame(made[:100], "text string, lang string"))
    asked = spark.createDataFrame([*made[100:], (None, "aa"), ("12 !", "aa"), ("", None)], "text string, lang string").withColumn("score", F.lit("old"))
    got = language.identify_language(asked, model).collect()
    assert all(r.lang_pred == r.lang for r in got[:60]) and [(r.lang_pred, r.score) for r in got[60:]] == [("und", 0.0)] * 3
    left = language.drop_unknown_language(asked, model)
    assert left.columns == asked.columns and left.count() == 60 and left.first().score == "old"
    assert language.train(asked.limit(0)) is None


def test_copies_count_once_in_training(spark, monkeypatch):
    monkeypatch.setattr(language, "fit", lambda texts, languages: sorted(zip(languages, texts, strict=True)))
    texts = [("aa", f"copied {c}") for c in "abcdef"] + [("bb", "copied a")]
    labelled = spark.createDataFrame(texts, "lang string, text string").crossJoin(spark.range(2000))
    assert language.train(labelled) == texts


def test_languages_of_a_script_with_thousands_of_letters():
    # Invented texts: both languages use the same script, but other characters of it.
    rnd = random.Random(9)
    made = [("".join(chr(0x4E00 + 2 * rnd.randrange(1000) + own) for _ in range(40)), "ab"[own]) for own in (0, 1) for _ in range(150)]
    rnd.shuffle(made)
    texts, languages = zip(*made, strict=True)
    found, _ = language.predict(language.fit(list(texts[:200]), list(languages[:200])), pa.array(texts[200:]))
    assert found == list(languages[200:])


def test_group_terms_do_not_make_a_text_toxic():
    # Invented training sentences in which insults often come with one group term.
    rnd = random.Random(5)
    texts, labels = [], []
    for n in range(600):
        toxic = n % 3 == 0
        words = rnd.choices([f"w{chr(97 + i)}" for i in range(20)], k=12) + (["idiot"] if toxic and n % 2 else []) + (["clown"] if toxic else [])
        words += ["muslims"] if toxic and rnd.random() < 0.8 or rnd.random() < 0.05 else ["christians"]
        texts.append(" ".join(words))
        labels.append(int(toxic))
    held = [np.unique(toxicity.word_hashes([t])) for t in texts]
    gap = {}
    for fairness in (0.0, 100.0):
        model = toxicity.fit(held, np.array(labels), fairness=fairness)
        a, b, bad, empty = toxicity.predict(model, pa.array(["many muslims here", "many christians here", "you clown", None]))
        gap[fairness] = abs(a - b)
    assert gap[100.0] < 0.02 < gap[0.0] and bad > 0.7 and a < 0.5 and 0 <= empty <= 0.5


def test_quality_signals_and_bound(spark):
    docs = spark.createDataFrame([*rows(), (900, "a b c d e f g h i\n" * 3 + "$ #x\n\n", None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules(docs, labels).collect()}
    for r in docs.collect():
        text, own = r.text or "", got[r.doc_id]
        words, lines = text.encode().split(), [x for x in text.split("\n") if x.encode().split()]
        seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if seen[tuple(words[k : k + 8])] > 1 for j in range(8)}
        assert (own.n_words, own.word_chars, own.n_symbols, own.n_dup_lines, own.n_repeat_words) == (
            len(words), len(b"".join(words).decode()), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert own.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and own.kept == (not own.base_failed)
    tails = spark.createDataFrame([(k, n) for n in (5, 300) for k in (0, 1, 4)], "k long, n long").withColumn("p", binomial_tail(F.col("k"), F.col("n"), 0.02))
    for r in tails.where("k <= 0.02 * n").collect():
        assert abs(r.p - sum(comb(r.n, i) * 0.02**i * 0.98 ** (r.n - i) for i in range(r.k + 1))) < 1e-9


def test_binomial_tail_of_many_trials(spark):
    n, k, p = 2_000_000, 99_500, 0.05
    terms = (lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log(1 - p) for i in range(k - 15_000, k + 1))
    got = spark.createDataFrame([(k, n)], "k long, n long").select(binomial_tail(F.col("k"), F.col("n"), p)).first()[0]
    assert abs(got - sum(map(exp, terms))) < 1e-6


def test_certified_cutoffs_reject_symbols_but_not_good_texts(spark):
    plain = " ".join(f"w{i}" for i in range(30))
    marked = " ".join(f"w{i}%%%" for i in range(30))
    docs = spark.createDataFrame([(i, marked if i % 5 == 0 else plain, "aa") for i in range(6000)], "doc_id long, text string, lang string")
    labels = docs.where("doc_id < 5500").select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    assert {(r.kept, r.n_symbols > 0) for r in quality_rules(docs, labels).collect()} == {(True, False), (False, True)}
    few = quality_rules(docs, labels.where("doc_id < 60"))  # too few labels prove nothing
    assert few.where("not kept").count() == 0


def test_mix_meets_targets(spark):
    rnd = random.Random(6)
    made = [(i, " ".join(["w"] * rnd.randint(0, 60)), s) for i, s in enumerate(["a"] * 5000 + ["b"] * 900 + ["c"] * 900 + [None] * 300)]
    docs = spark.createDataFrame([*made, (None, None, "a")], "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == len(made) + 1
    total, taken = Counter(), Counter()
    targets = {}
    for r in got:
        assert r.taken <= 3 * r.size and r.taken == r.copies * r.size
        key = r.source_size
        total[key], taken[key], targets[key] = total[key] + r.size, taken[key] + r.taken, r.target
    assert len(total) == 4 and all(total[k] == k and targets[k] <= 3 * k and abs(taken[k] - targets[k]) <= 60 for k in total)
    assert abs(sum(targets.values()) - sum(total.values())) < 1e-3
    assert mixed_documents(docs).count() == sum(r.copies for r in got)
    assert mix_sources(docs.limit(0)).count() == 0


def test_archives_round_trip(spark):
    pages = [(i, f"http://www.h{i % 3}.example.org/{i % 7}?q={i}", f"<p>page {i % 9} é\r\n\r\nWARC/1.1\r\n</p>") for i in range(40)]
    pages += [(100, None, None), (101, "https://a b.example\n.org/x#top", ""), (102, "x", "last")]
    pages += [(200 + i, "big", f"{i}" * 70_000) for i in range(3)] + [(300, "huge", "é" * 600_000)]
    folder = shared_folder(spark)
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4), folder, "2025-01-01T00:00:00Z")
    got = capture_histories(read_archives(spark, folder, payloads=True)).collect()
    assert all(r.block is None for r in read_archives(spark, folder).collect())
    assert not {r.file for r in got if r.payload_bytes >= 1 << 16} & {r.file for r in got if r.payload_bytes < 1 << 16}
    newest = {}
    for i, _, html in pages:
        newest[html or ""] = max(i, newest.get(html or "", i))
    html_of = {i: h or "" for i, _, h in pages}
    assert sorted(r.page_id for r in got) == sorted(html_of)
    keys = [(r.url_key, r.captured_at, r.file, r.offset) for r in got]
    assert keys == sorted(keys)
    for r in got:
        html, first = html_of[r.page_id], newest[html_of[r.page_id]]
        assert (r.payload_bytes, r.payload_digest) == (len(html.encode()), b32encode(sha1(html.encode()).digest()).decode())
        assert (r.record_type, r.refers_to, r.block) == (("response", None, html) if first == r.page_id else ("revisit", first, None))


def test_loser_tree_and_url_keys():
    rnd = random.Random(7)
    for k in (0, 1, 2, 3, 7):
        runs = [sorted((f"k{rnd.randint(0, 9)}", "t", None, None, None, 0, "", None, None, f"f{r}", i, 0) for i in range(rnd.randint(0, 9))) for r in range(k)]
        merged = [(c[0], c[1], c[9], c[10]) for c in merge_runs(runs)]
        assert merged == sorted((c[0], c[1], c[9], c[10]) for run in runs for c in run)
    assert url_key("https://www.News.example.com/a/b?c=1#d") == "com,example,news)/a/b?c=1"
