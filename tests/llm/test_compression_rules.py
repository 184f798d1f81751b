"""Rule-based quality against a brute-force version, on made-up texts with odd white space, copies, keys and long runs."""

import base64
import random
import re

import pytest
from pyspark.sql import functions as F

from campuspulse.llm import compression_rules

DRAW = random.Random(12)
WORDS = ["".join(DRAW.choice("etaoinshrdlu") for _ in range(DRAW.randint(2, 9))) for _ in range(2500)]


def prose(n: int) -> str:
    return " ".join(DRAW.choice(WORDS) for _ in range(n))


PASSAGE = prose(9)
KEYS = " ".join(base64.b64encode(DRAW.randbytes(30)).decode() for _ in range(400))
TEXTS = [
    None, "", " \t\r\n", "a", "ä\x1c漢 #*$%&|<>\x0b🙂", prose(19), prose(20), prose(3000), KEYS, prose(900) + KEYS[:9000],
    f"{PASSAGE}\n{PASSAGE}\n\n \n \n{prose(40)}\n{PASSAGE}", "x " * 500, "\n".join([prose(12), "same line"] * 30), prose(20000),
    PASSAGE + " " + prose(20), prose(200), " ".join("abcdefgh") + " " + " ".join("abcdefgh"),
]


def brute(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen: dict = {}
    for window in windows:
        seen[window] = seen.get(window, 0) + 1
    again = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


@pytest.mark.parametrize("step", [100, 4 << 20])
def test_counts_match_brute_force(spark, monkeypatch, step):
    monkeypatch.setattr(compression_rules, "STEP", step)
    rows = [(i, t, "x", 7) for i, t in enumerate(TEXTS + TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, ratio int").coalesce(1)
    if step == 100:
        # Workers have their own copy of the module, so the cutting is tested here.
        batch = docs.select("doc_id", "text").toArrow().to_batches()[0]
        found = [r for out in compression_rules._measure(iter([batch])) for r in out.to_pylist()]
        found = [(r["doc_id"], *list(r.values())[1:6]) for r in found]
    else:
        found = [tuple(r)[:6] for r in compression_rules.measures(docs).collect()]
    assert sorted(found) == [(i, *brute(text)) for i, text, *_ in rows]


def test_verdicts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r.doc_id: r for r in compression_rules.judged(compression_rules.measures(docs)).collect()}
    assert {i for i, r in rows.items() if r.kept} == {6, 7, 13, 14, 15}
    assert not rows[8].base_failed and not rows[8].in_band
    assert rows[9].in_band and rows[9].bad_chunk_share > compression_rules.BAD_SHARE
    assert rows[0].ratio is None and rows[1].base_failed
    assert not compression_rules.judged(compression_rules.measures(docs.limit(0))).count()


def test_well_rated_documents_are_kept(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    good = spark.read.parquet(f"{root}/labels.parquet").filter("quality = 1").select("doc_id")
    judged = compression_rules.quality_rules(spark, root).filter("n_words >= 20").join(good, "doc_id")
    assert judged.agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.97
