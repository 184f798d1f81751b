"""Queries without SQL, checked against plain-Python versions over the collected tables."""

import xml.etree.ElementTree as ET

import pytest

from campuspulse.operators import definitions
from campuspulse.operators.provisioning import attach_campaigns, campaigns_from_classes
from campuspulse.plans import retention
from campuspulse.sources.tables import Tables
from pyspark.sql import functions as F


def _parse(text):
    try:
        return ET.fromstring(text.encode("utf-8"))
    except ET.ParseError:
        return None


def _prompts(root):
    if root is None or root.tag != "campaign":
        return []
    return root.findall("surveys/survey/contentList/prompt")


def _first_type(prompt):
    types = prompt.findall("promptType")
    return "".join(types[0].itertext()) if types else None


def _bad(prompt):
    return _first_type(prompt) in ("single_choice", "multi_choice") and not prompt.findall("properties/property")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def campaigns(spark, data_dir, request):
    t = Tables(spark, f"{data_dir}/{request.param}")
    return t, t.campaign.select("id", "urn", "xml", "name", "author_usernames").collect()


def test_definition_audit(campaigns):
    t, rows = campaigns
    got = {r.campaign_id: (r.status, r.n_bad) for r in definitions.classify_definitions(t.campaign).collect()}
    expected = {}
    for r in rows:
        root = _parse(r.xml)
        if root is None:
            expected[r.id] = ("unparseable", None)
        else:
            n = sum(_bad(p) for p in _prompts(root))
            expected[r.id] = ("malformed" if n else "ok", n)
    assert got == expected


def test_photo_and_identity_flags(campaigns):
    t, rows = campaigns
    photo = {r.campaign_id: r.has_photo for r in definitions.photo_campaigns(t.campaign).collect()}
    named = {
        r.name: r.conflict
        for r in definitions.definition_conflicts(
            t.campaign.select(F.col("id").cast("string").alias("name"), "xml")
        ).collect()
    }
    for r in rows:
        root = _parse(r.xml)
        if root is None:
            assert photo[r.id] is None and named[str(r.id)] is None
            continue
        assert photo[r.id] == any(_first_type(p) == "photo" for p in _prompts(root))
        own = root.tag == "campaign" and (root.find("campaignName") is not None or root.find("campaignUrn") is not None)
        assert named[str(r.id)] == own


def test_fan_out_names(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.1")
    import re

    defs = spark.createDataFrame([("Free Time",)], "name string")
    got = {r.class_id: r for r in campaigns_from_classes(t.school_class, defs, "lausd:2014:fall:.*?:.*?:math").collect()}
    expected = {}
    for c in t.school_class.collect():
        if re.search("lausd:2014:fall:.*?:.*?:math", c.urn):
            tail = c.urn[len("urn:class:"):] if c.urn.startswith("urn:class:") else c.urn
            if " " in c.name:
                expected[c.id] = ("urn:campaign:" + tail + ":freetime", "Free Time " + c.name.split(" ", 1)[1], "ok")
            else:
                expected[c.id] = (None, None, "rejected")
    assert {k: (v.campaign_urn, v.campaign_name, v.status) for k, v in got.items()} == expected
    assert expected


def test_attach_every_definition(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.1")
    targets = t.school_class.filter(F.col("urn").contains(":seminar:")).select(
        F.col("urn").alias("class_urn"), F.concat(F.lit("urn:campaign:"), F.regexp_replace("urn", "^urn:class:", "")).alias("prefix")
    )
    defs = spark.createDataFrame([("Trash",), ("TimeUse",), ("FoodHabits",)], "name string")
    got = sorted((r.class_urn, r.campaign_urn) for r in attach_campaigns(targets, defs).collect())
    urns = [r.urn for r in t.school_class.collect() if ":seminar:" in r.urn]
    expected = sorted(
        (u, "urn:campaign:" + (u[len("urn:class:"):] if u.startswith("urn:class:") else u) + ":" + d)
        for u in urns for d in ("Trash", "TimeUse", "FoodHabits")
    )
    assert got == expected


def test_retention_notices_address_the_first_author(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.1")
    decisions = retention.retention_decisions(retention.inactive_campaigns(t))
    notices = {r.campaign_id: r for r in retention.retention_notices(decisions, t.app_user).collect()}
    emails = {u.username: u.email_address for u in t.app_user.collect()}
    campaigns = {c.id: c for c in t.campaign.collect()}
    for d in decisions.collect():
        c = campaigns[d.campaign_id]
        first = c.author_usernames[0] if c.author_usernames else None
        n = notices[d.campaign_id]
        assert n.to_email == emails.get(first)
        assert n.attachment == (c.urn.replace(":", "_") + ".xml" if d.decision == "delete" else None)
    assert len(notices) == decisions.count()


def test_campaign_completion(spark, data_dir):
    from decimal import ROUND_HALF_UP, Decimal

    from campuspulse.plans.activity import campaign_completion

    t = Tables(spark, f"{data_dir}/odd")
    got = {r.campaign_id: r for r in campaign_completion(t).collect()}
    prompts = {}
    for c in t.campaign.collect():
        root = _parse(c.xml)
        prompts[c.id] = None if root is None else {
            s.findtext("id"): len(s.findall("contentList/prompt")) for s in root.findall("surveys/survey")
        }
    responses = {r.id: (r.campaign_id, r.survey_id) for r in t.survey_response.collect()}
    answered, settled = {}, {}
    for a in t.prompt_response.dropDuplicates(["id"]).collect():
        if a.response not in ("SKIPPED", "NOT_DISPLAYED"):
            answered.setdefault(a.survey_response_id, set()).add(a.prompt_id)
        if a.response != "SKIPPED":
            settled.setdefault(a.survey_response_id, set()).add(a.prompt_id)
    per_campaign = {}
    for rid, (cid, survey) in responses.items():
        per_campaign.setdefault(cid, []).append((len(answered.get(rid, ())), len(settled.get(rid, ())), survey))
    assert set(got) == set(per_campaign)
    for cid, counts in per_campaign.items():
        r = got[cid]
        n = prompts.get(cid)
        mean = (Decimal(sum(c for c, _, _ in counts)) / len(counts)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert (r.prompts, r.responses, r.answered_per_response) == (
            None if n is None else sum(n.values()), len(counts), mean
        )
        assert r.complete_responses == sum(1 for _, done, survey in counts if n and survey in n and done >= n[survey])
