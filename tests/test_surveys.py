"""Choice results and response locations against plain Python versions, and the staff intake from a roster file."""

import datetime as dt
import json
import random
import re
from collections import Counter
from statistics import median

from campuspulse.functions.xml import parse
from campuspulse.plans import onboarding, surveys
from campuspulse.sources.tables import Tables
from tests.tables import write_tables


def _choices(t: Tables) -> dict:
    labels, picked, answered = {}, Counter(), Counter()
    for c in t.campaign.collect():
        root = parse(c.xml)
        for survey in root.findall("surveys/survey") if root is not None else []:
            for prompt in survey.iter("prompt"):
                if prompt.findtext("promptType") in ("single_choice", "multi_choice"):
                    for option in prompt.findall("properties/property"):
                        labels.setdefault((c.id, survey.findtext("id"), prompt.findtext("id"), option.findtext("key")), option.findtext("label"))
    campaigns = {r.id for r in t.campaign.select("id").collect()}
    responses = {r.id: (r.campaign_id, r.survey_id) for r in t.survey_response.collect() if r.campaign_id in campaigns}
    for a in {r.id: r for r in t.prompt_response.collect()}.values():
        if a.survey_response_id in responses and a.prompt_type.endswith("_choice") and a.response not in ("SKIPPED", "NOT_DISPLAYED"):
            prompt = (*responses[a.survey_response_id], a.prompt_id)
            answered[prompt] += 1
            try:
                keys = [a.response] if a.prompt_type == "single_choice" else {str(k) for k in json.loads(a.response)}
            except ValueError:
                keys = []
            picked.update((*prompt, key) for key in keys)
    return {
        key: (labels.get(key), picked[key], answered[key[:3]], picked[key] / answered[key[:3]] if answered[key[:3]] else None)
        for key in labels.keys() | picked.keys()
    }


def test_choice_results(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        t = Tables(spark, f"{data_dir}/{scale}")
        rows = surveys.choice_results(t).collect()
        assert {tuple(r)[:4]: tuple(r)[4:] for r in rows} == _choices(t) and len(rows) == len(_choices(t))


def test_choice_results_of_odd_answers(spark):
    # Definitions and answers are made up for the test.
    option = "<properties><property><key>0</key><label>no</label></property><property><key>0</key><label>again</label></property></properties>"
    prompt = f"<prompt><id>p</id><promptType>multi_choice</promptType>{option}</prompt>"
    xml = f"<campaign><surveys><survey><id>s</id><contentList><repeatableSet><prompts>{prompt}</prompts></repeatableSet></contentList></survey></surveys></campaign>"
    answers = ["[0,0,1]", "[0", "[0] x", "{}", "SKIPPED", "[]", "[1]"]
    root = write_tables(spark, {
        "campaign": [{"id": 1, "xml": xml}, {"id": 2, "xml": xml[:-3]}],
        "survey_response": [{"id": 1, "campaign_id": 1, "survey_id": "s"}, {"id": 2, "campaign_id": 9, "survey_id": "s"}],
        "prompt_response": [{"id": i, "survey_response_id": 1, "prompt_id": "p", "prompt_type": "multi_choice", "response": a} for i, a in enumerate(answers)]
        + [{"id": 50, "survey_response_id": 2, "prompt_id": "p", "prompt_type": "single_choice", "response": "0"}],
    })
    rows = surveys.choice_results_job(spark, root).collect()
    assert {tuple(r) for r in rows} == {(1, "s", "p", "0", "no", 1, 6, 1 / 6), (1, "s", "p", "1", None, 2, 6, 2 / 6)}


def test_codebook(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    asked, given, numbers = {}, {}, {}
    for c in t.campaign.collect():
        root = parse(c.xml)
        for survey in root.findall("surveys/survey") if root is not None else []:
            for p in survey.iter("prompt"):
                if p.findtext("id") is not None and survey.findtext("id") is not None:
                    asked.setdefault((c.id, survey.findtext("id"), p.findtext("id")), (p.findtext("promptText") or None, p.findtext("promptType") or None))
    campaigns = {r.id for r in t.campaign.select("id").collect()}
    responses = {r.id: (r.campaign_id, r.survey_id) for r in t.survey_response.collect() if r.campaign_id in campaigns}
    for a in {r.id: r for r in t.prompt_response.collect()}.values():
        if a.survey_response_id in responses:
            prompt = (*responses[a.survey_response_id], a.prompt_id)
            own = given.setdefault(prompt, [])
            if a.response not in ("SKIPPED", "NOT_DISPLAYED"):
                own.append(a.response)
                if a.prompt_type == "number" and re.fullmatch(r" *[+-]?[0-9]+([.][0-9]+)? *", a.response):
                    numbers.setdefault(prompt, []).append(float(a.response))
    expected = {}
    for prompt in asked.keys() | given.keys():
        values, own = numbers.get(prompt), given.get(prompt, [])
        span = (min(values), median(values), max(values)) if values else (None, None, None)
        expected[prompt] = (*asked.get(prompt, (None, None)), len(own), len(set(own)), *span)
    rows = surveys.campaign_codebook_job(spark, f"{data_dir}/odd").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == expected and len(rows) == len(expected)


def test_mobility_days(spark):
    draw, hour = random.Random(5), surveys.HOUR
    data = ['{"mode":"walk"}', '{"mode":"still","x":1}', '{"mode":3}', '{"mode":"walk"} x', "[]", "", '{"mode":null}']
    points = [{"id": i, "user_id": draw.randint(1, 3), "uid": f"u{i % 230}", "time": draw.randint(-30, 90) * hour // 3, "data": draw.choice(data)} for i in range(260)]
    for p in points:
        p["time_adjusted"] = p["time"] - 7 * hour
    root = write_tables(spark, {"observer_stream_data": points + points[:5]})
    first = {}
    for p in points:
        first.setdefault((p["user_id"], p["uid"]), p)
    expected = {}
    for user in (1, 2, 3):
        own = sorted((p for p in first.values() if p["user_id"] == user), key=lambda p: (p["time"], p["id"]))
        for p, following in zip(own, [*own[1:], None], strict=True):
            mode = {0: "walk", 1: "still"}.get(data.index(p["data"]), "unknown")
            stay = following["time"] - p["time"] if following else hour + 1
            sums = expected.setdefault((user, dt.date(1970, 1, 1) + dt.timedelta(days=p["time_adjusted"] // (24 * hour)), mode), [0, 0])
            sums[0] += 1
            sums[1] += stay if stay <= hour else 0
    rows = surveys.mobility_days_job(spark, root).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in rows} == expected


def test_locations_match_all_pairs(spark):
    draw, hour = random.Random(2), surveys.HOUR
    sent = [None, '{"latitude":1.5,"longitude":2}', '{"latitude":"1","longitude":2}', "{'latitude':1,'longitude':2}", '{"latitude":1,"longitude":2} x', "[]"]
    responses = [{"id": i, "user_id": draw.randint(1, 3), "epoch_millis": draw.randint(-20, 60) * hour // 2, "location": draw.choice(sent)} for i in range(300)]
    points = [
        {"id": i, "user_id": draw.randint(1, 2), "time": draw.randint(-40, 120) * hour // 4 + draw.choice([0, 0, 1]),
         "location_latitude": draw.choice([None, float(i), float(i)]), "location_longitude": float(-i)}
        for i in range(120)
    ]
    root = write_tables(spark, {"survey_response": responses + responses[:9], "observer_stream_data": points})
    expected = set()
    for r in responses:
        near = sorted(
            (abs(p["time"] - r["epoch_millis"]), p["time"], p["id"], p["location_latitude"], p["location_longitude"])
            for p in points if p["user_id"] == r["user_id"] and p["location_latitude"] is not None and abs(p["time"] - r["epoch_millis"]) <= hour
        )
        if r["location"] == sent[1]:
            expected.add((r["id"], 1.5, 2.0, "phone", None))
        else:
            expected.add((r["id"], *near[0][3:], "passive", near[0][0]) if near else (r["id"], None, None, "none", None))
    rows = surveys.response_locations_job(spark, root).collect()
    assert set(map(tuple, rows)) == expected and len(rows) == len(responses)


def test_staff_intake(spark, tmp_path):
    # Names and addresses are made up for the test.
    (tmp_path / "roster.csv").write_text('7,Ana,"Lo, ""L""\nX", a@example.com ,North\n8,,É,,North\n9,Ana,Z,,\n')
    users = spark.createDataFrame([("lausd-1",), ("lausd-3",)], "username string")
    rows = onboarding.staff_onboarding(spark, str(tmp_path / "roster.csv"), users, width=1, out=f"{tmp_path}/out").collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(
        [("7", "Ana", 'Lo, "L"\nX', " a@example.com ", "North"), ("8", None, "É", None, "North"), ("9", "Ana", "Z", None, None)], key=str
    )
    names = {r.username for r in rows}
    assert len(names) == 3 and not names & {"lausd-1", "lausd-3"} and {(r.class_urn, r.role) for r in rows} == {("urn:class:public", "restricted")}
    accounts = spark.read.parquet(f"{tmp_path}/out/accounts")
    assert accounts.filter("class_creation_privilege AND user_setup_privilege").count() == 3
    assert {r.username for r in spark.read.parquet(f"{tmp_path}/out/memberships").collect()} == names
    sheet = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{tmp_path}/out/sheet")
    assert {(r.username, r.password) for r in sheet.collect()} == {(r.username, r.password) for r in accounts.collect()}
