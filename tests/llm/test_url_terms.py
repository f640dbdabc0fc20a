"""Unwanted terms in URLs: boundaries, harmless phrases and vocabularies from files. All URLs are made up for the tests."""

from __future__ import annotations

import pytest

from tripmart.llm import url_filter


def _verdicts(spark, urls, **terms):
    rows = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), [], **terms).collect()
    return [r["verdict"] for r in sorted(rows, key=lambda r: r["page_id"])]


@pytest.mark.parametrize("verdict, urls", [
    ("allow", ["http://adult-education.edu/", "http://stop-spam.org", "http://a.org/sex-education", "http://a.org/free+sex_education", "http://essex.ac.uk/poker",
               "http://a.org/free.software/download", "http://a.org/win/win/win", "http://a.org/" + "sex-education-" * 50_000, None, ""]),
    ("block", ["http://CASINO.org", "http://a.org/adult-education/sex-dating", "http://a.org/x?q=free_nude", "http://a.org/online%20gambling", "http://a.org/sex-education-porn"])])
def test_terms_count_outside_harmless_phrases(spark, verdict, urls):
    assert _verdicts(spark, urls) == [verdict] * len(urls)


def test_terms_are_read_from_a_file(spark, scratch):
    with open(f"{scratch}/terms.txt", "w") as file:
        file.write("# own terms\nstrict Gizmo\nsoft red\nsoft  blue\nsoft blue\n\nharmless gizmo-museum\nstrict\n")
    terms = url_filter.read_terms(spark, f"{scratch}/terms.txt")
    assert terms == {"strict": ["gizmo"], "soft": ["blue", "red"], "harmless": ["gizmo-museum"]}
    assert _verdicts(spark, ["http://gizmo.org", "http://gizmo.museum", "http://a.org/red/red", "http://a.org/red/blue", "http://casino.org"], **terms) == [
        "block", "allow", "allow", "block", "allow"]
    assert _verdicts(spark, ["http://gizmo.org"], strict=[], soft=[], harmless=[]) == ["allow"]
