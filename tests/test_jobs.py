"""Tests for job discovery and option parsing."""

from datetime import datetime
from typing import get_type_hints

import pytest

from changelake.errors import JobError
from changelake.jobs import OPTION_PARSERS, all_jobs, parse_options


@pytest.mark.parametrize("name", all_jobs())
def test_job_has_a_docstring_and_a_parser_for_every_option(name):
    job = all_jobs()[name]
    option_types = {
        hint
        for option, hint in get_type_hints(job).items()
        if option not in ("spark", "return")
    }
    assert job.__doc__
    assert option_types <= OPTION_PARSERS.keys()


def test_options_are_parsed_to_their_declared_types():
    options = parse_options(
        all_jobs()["product_recommendations"], {"cutoff": "2026-02-01", "n": "3"}
    )
    assert options == {"cutoff": datetime(2026, 2, 1), "n": 3}


@pytest.mark.parametrize("texts", [{"output": "somewhere"}, {"moment": "yesterday"}])
def test_unknown_options_and_invalid_values_are_rejected(texts):
    with pytest.raises(JobError):
        parse_options(all_jobs()["orders_as_of"], texts)
