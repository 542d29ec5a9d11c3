"""Jobs without a fixed result: checked by held-out accuracy and by agreement with their parts."""

from __future__ import annotations
from keelson.plans._io import Tables
from keelson.plans.month_close import payroll_month_close
from keelson.plans.risk import fit_absence_risk


def test_risk_model_beats_chance_on_held_out_month(spark, sf001):
    t = Tables(spark, sf001)
    model = fit_absence_risk(t.attendance, t.staff, t.leave_records, monthly_limit=4)
    assert model.held_out_auc is not None and model.held_out_auc > 0.7
    scores = model.scores.collect()
    assert len(scores) == t.staff.count()
    assert all(0.0 <= r["risk"] <= 1.0 for r in scores)
