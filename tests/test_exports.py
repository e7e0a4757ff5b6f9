"""Tests for files exported to targeting systems."""

from __future__ import annotations

import csv
import math

import pytest

from tests.support import at
from tvmeasure import Scope
from tvmeasure.plans.audiences import jobs as audiences


def test_holdout_assignment_depends_only_on_id_and_salt(spark, medium, out):
    def sample_holdout(**options):
        arm_by_id = dict(audiences.holdout_sample(spark, medium, **options).collect())
        return set(arm_by_id), {tv for tv, arm in arm_by_id.items() if arm == "holdout"}

    universe, holdout = sample_holdout(output=out.folder)
    assert len(holdout) == pytest.approx(
        len(universe) / 10, abs=math.sqrt(len(universe))
    )
    assert {tv for (tv,) in out.table("holdout").read().collect()} == holdout

    one_week_universe, one_week_holdout = sample_holdout(
        scope=Scope(end=at("2024-01-08"))
    )
    assert one_week_holdout == holdout & one_week_universe
    assert holdout < sample_holdout(share=0.2)[1]
    assert len(holdout & sample_holdout(salt="another study")[1]) < 0.2 * len(holdout)
