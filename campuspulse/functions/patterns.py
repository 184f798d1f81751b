"""URN matching rules: deployment regexes and SQL LIKE filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column

# Subject aliases of the deployment reports: the 'ecs' course also runs as a seminar.
SUBJECT_ALIASES = {"ecs": "ecs|seminar"}


def _semester_fragment(semester: str | Sequence[str] | None) -> str:
    """A semester string is spliced in verbatim (a regex fragment); a list of semesters is grouped."""
    if semester is None:
        return ""
    if isinstance(semester, str):
        return semester
    return "(" + "|".join(semester) + ")"


def deployment_regexes(
    semester: str | Sequence[str] | None,
    subject: str,
    list_all: int | bool,
    org: str = "lausd",
    project_org: str = "pilotnet",
    project_marker: str = "Pilotnet",
    aliases: dict[str, str] | None = None,
) -> tuple[str, str]:
    """The (include, exclude) regexes that pick the classes of one deployment.

    Rules, in order: exclude URNs holding a space, and unless ``list_all`` also those naming the project
    organisation; include ``:<org>:.*<semester>.*`` (``:<org>:.*`` for semester 'all' or empty); unless the subject
    is 'all', append ``(<subject>).*`` lower-cased with aliases widened wherever they stand in it. A subject equal to the
    project organisation instead includes ``:<project_org>.*<semester>.*`` (semester taken literally) and excludes only a
    space.
    Both regexes are unanchored and matched ignoring case.
    """
    aliases = SUBJECT_ALIASES if aliases is None else aliases
    sem = _semester_fragment(semester)
    subject = (subject or "all").strip()
    exclude = " " if list_all else f" |{project_marker}"
    if sem in ("", "all"):
        include = f":{org}:.*"
    else:
        include = f":{org}:.*{sem}.*"
    if subject.lower() != "all":
        subj = subject.lower()
        for name, widened in aliases.items():
            subj = subj.replace(name, widened)
        include = f"{include}({subj}).*"
    if subject.lower() == project_org.lower():
        include = f":{project_org}.*{sem}.*"
        exclude = " "
    return include, exclude


def matches_ci(col: Column, regex: str) -> Column:
    """Unanchored regex match ignoring case."""
    return col.rlike(f"(?i){regex}")


def like_filter(col: Column, include: str, exclude: str | None) -> Column:
    """SQL LIKE include/exclude ignoring case. An empty exclude pattern excludes nothing."""
    cond = col.ilike(include)
    if exclude:
        cond = cond & ~col.ilike(exclude)
    return cond


def student_name(username: Column, marker: str = "lausd") -> Column:
    """A school-style username: holds ``marker`` in any case, or starts with a digit."""
    return username.rlike(f"(?i){marker}") | username.rlike("^[0-9]")
