"""Facts about campaign definitions (XML), read in one pass per document.

A document is parsed once, by an Arrow-batched function that returns whether it is well-formed together with everything
the audits ask about, so no second parser can disagree and fail the job. A byte-order mark, a document type and
entities declared elsewhere are no faults.
"""

from __future__ import annotations

from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHOICE_TYPES = ("single_choice", "multi_choice")
FACTS = T.StructType(
    [
        T.StructField("well_formed", T.BooleanType()),
        T.StructField("bad_choices", T.IntegerType()),
        T.StructField("has_photo", T.BooleanType()),
        T.StructField("own_identity", T.BooleanType()),
    ]
)
SURVEY_PROMPTS = T.ArrayType(
    T.StructType([T.StructField("survey_id", T.StringType()), T.StructField("prompts", T.IntegerType())])
)


def parse(text: str | None) -> Element | None:
    """The root element, or None for a null text and for one that is not well-formed."""
    if text is None:
        return None
    builder = TreeBuilder()
    parser = expat.ParserCreate("UTF-8")
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(text.encode("utf-8"), True)
    except expat.ExpatError:
        return None
    return builder.close()


def _surveys(root: Element) -> list[Element]:
    return root.findall("surveys/survey") if root.tag == "campaign" else []


def _prompts(survey: Element) -> list[Element]:
    """Prompts directly under contentList; those inside a repeatableSet are not checked."""
    return survey.findall("contentList/prompt")


def _type(prompt: Element) -> str | None:
    first = prompt.find("promptType")
    return None if first is None else "".join(first.itertext())


def _facts(text: str | None) -> tuple[bool, int | None, bool | None, bool | None]:
    root = parse(text)
    if root is None:
        return False, None, None, None
    prompts = [prompt for survey in _surveys(root) for prompt in _prompts(survey)]
    bad = sum(_type(p) in CHOICE_TYPES and p.find("properties/property") is None for p in prompts)
    own = root.tag == "campaign" and (root.find("campaignName") is not None or root.find("campaignUrn") is not None)
    return True, bad, any(_type(p) == "photo" for p in prompts), own


@F.pandas_udf(FACTS)
def definition_facts(xml: pd.Series) -> pd.DataFrame:
    """Whether the definition is well-formed, how many choice prompts lack options, whether it has a photo prompt and
    whether it names its own campaign or URN; the last three are null when it is not well-formed."""
    return pd.DataFrame([_facts(text) for text in xml], columns=FACTS.names, dtype=object)


@F.pandas_udf(SURVEY_PROMPTS)
def survey_prompts(xml: pd.Series) -> pd.Series:
    """The number of prompts directly under each survey's contentList; null when the text is not well-formed."""

    def count(text: str | None) -> list[dict] | None:
        root = parse(text)
        if root is None:
            return None
        return [{"survey_id": s.findtext("id"), "prompts": len(_prompts(s))} for s in _surveys(root)]

    return pd.Series([count(text) for text in xml], dtype=object)


OFFERED = T.ArrayType(
    T.StructType([T.StructField(name, T.StringType()) for name in ("survey_id", "prompt_id", "option_key", "label")])
)


@F.pandas_udf(OFFERED)
def choice_options(xml: pd.Series) -> pd.Series:
    """The options of every choice prompt anywhere in a survey, in order; null when the text is not well-formed."""

    def offered(text: str | None) -> list[dict] | None:
        root = parse(text)
        if root is None:
            return None
        return [
            {"survey_id": s.findtext("id"), "prompt_id": p.findtext("id"), "option_key": o.findtext("key"), "label": o.findtext("label")}
            for s in _surveys(root)
            for p in s.iter("prompt")
            if _type(p) in CHOICE_TYPES
            for o in p.findall("properties/property")
        ]

    return pd.Series([offered(text) for text in xml], dtype=object)


QUESTIONS = T.ArrayType(
    T.StructType([T.StructField(name, T.StringType()) for name in ("survey_id", "prompt_id", "question", "declared_type")])
)


@F.pandas_udf(QUESTIONS)
def questions(xml: pd.Series) -> pd.Series:
    """The wording and type of every prompt anywhere in a survey, in order; null when the text is not well-formed."""

    def asked(text: str | None) -> list[dict] | None:
        root = parse(text)
        if root is None:
            return None
        return [
            {"survey_id": s.findtext("id"), "prompt_id": p.findtext("id"), "question": p.findtext("promptText") or None, "declared_type": _type(p) or None}
            for s in _surveys(root)
            for p in s.iter("prompt")
        ]

    return pd.Series([asked(text) for text in xml], dtype=object)


def fact(name: str, xml: str = "xml") -> Column:
    """One field of ``definition_facts``."""
    return definition_facts(xml)[name]
