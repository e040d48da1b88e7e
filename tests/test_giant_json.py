"""Bodies that are cut into records give what parsing them whole gives."""

from __future__ import annotations

import json
import random

import pytest

from feedlake.functions import giant_json
from feedlake.functions.giant_json import cut_records
from feedlake.operators.payloads import opened
from feedlake.sources.specs import load_specs
from tests.conftest import data_dir


@pytest.mark.parametrize("block", [3, 7, 1 << 22])
def test_cut_records_are_the_elements(monkeypatch, block):
    monkeypatch.setattr(giant_json, "BLOCK", block)
    rng = random.Random(3)
    texts = ["", "a,b", '"', "\\", '\\"', "]}[{", "é漢", "\\\\\"", ":"]

    def value(depth):
        kind = rng.randrange(6 if depth < 4 else 4)
        if kind < 4:
            return [rng.choice(texts), rng.randrange(99), None, 0.5][kind]
        return [value(depth + 1) for _ in range(rng.randrange(4))] if kind == 4 else {rng.choice(texts) + str(i): value(depth + 1) for i in range(rng.randrange(4))}

    for _ in range(150):
        items = [value(0) for _ in range(rng.randrange(5))]
        body = {"x": {"items": [1]}, "a\\": value(1), "result": {"b": value(1), "items": items, "c": value(1)}, "d": value(1)}
        text = json.dumps(body, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1]))
        rest, records = cut_records(text.encode(), ["result", "items"])
        assert [json.loads(r) for r in records] == items
        body["result"]["items"] = []
        assert json.loads(rest) == body
        assert cut_records(text.encode(), ["result", "lacking"]) == (None, []) == cut_records(text.encode(), ["d2", "items"])
    assert cut_records(b' [1, {"a": [2]}] ', []) == (" [] ", [b"1", b' {"a": [2]}'])
    for broken in (b'{"result": [1', b'{"a": "b}', b"]["):
        assert cut_records(broken, ["result"])[0] == "["
    assert cut_records(b'{"result": 5, "items": [1]}', ["result", "items"])[0] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_bodies_cut_give_the_same_verdicts_and_records(spark, folder):
    raw = spark.read.parquet(f"{data_dir(folder)}/responses.parquet").where("feed is not null")
    specs = load_specs(spark.read.parquet(f"{data_dir(folder)}/feed_specs.parquet"))

    def rows(largest):
        out = opened(raw, specs, largest).selectExpr("feed", "request_key", "fetched_at", "body", "_verdict", "if(_verdict = 'ok', transform(_records, r -> to_json(r)), null) r")
        return sorted(map(str, out.collect()))

    whole, cut = rows(1 << 40), rows(0)
    differing = [(a, b) for a, b in zip(whole, cut) if a != b]
    # A body without an array at the path isn't parsed further once it is cut.
    assert len(whole) == len(cut) and all("_verdict='no_records'" in b for _, b in differing), differing[:2]
