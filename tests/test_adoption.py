"""First items, items gained together and the order of adoption, against plain Python over made-up customers."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, permutations

import pytest

import golden
from crosslift.config import StudyConfig
from crosslift.operators import adoption, regression
from crosslift.plans.study import study_marts

CFG = StudyConfig()
MONTHS = [f"2025-{m:02}" for m in range(10, 13)] + [f"2026-{m:02}" for m in range(1, 8)]
SENT = {c for c in range(60) if c % 3 == 0}


@pytest.fixture(scope="module")
def panel():
    """Items held per customer and month; some months are missing, items come and go."""
    draw, rows = random.Random(7), {}
    for c in range(60):
        held, more = set(draw.sample(range(1, 8), draw.choice([0, 0, 1]))), [0, 0, 1, 2] if c % 2 else [0] * 9 + [1, 2]
        for m in MONTHS:
            held = held | set(draw.sample(range(1, 8), draw.choice(more))) - ({draw.randrange(1, 8)} if draw.random() < 0.3 else set())
            if draw.random() < 0.85:
                rows[c, m] = held
    return rows


@pytest.fixture(scope="module")
def frames(spark, panel):
    rows = [golden.snapshot(c, m, held) for (c, m), held in panel.items()]
    rows += [golden.snapshot(70, "2025-12", set()), golden.snapshot(71, "2025-12", set(), is_test_customer=1), golden.snapshot(71, "2026-01", {1}, is_test_customer=1)]
    at = golden.send_rows()[0]
    return golden.features(spark, rows), golden.sends(spark, [at | {"customer_id": c, "message_id": f"m{c}"} for c in sorted(SENT)])


def test_time_to_first_item(frames, panel):
    ends = []
    for c in range(60):
        if panel.get((c, CFG.pre_month), {1}):
            continue
        later = [(i, panel[c, m]) for i, m in enumerate(MONTHS[3:], 1) if (c, m) in panel]
        first = next((i for i, held in later if held), None)
        if later:
            ends.append((int(c in SENT), first or later[-1][0], first is not None))
    want = {}
    for arm in (0, 1):
        share = 1.0
        for month in range(1, max(e for a, e, _ in ends if a == arm) + 1):
            risk = sum(a == arm and e >= month for a, e, _ in ends)
            gained = sum(a == arm and e == month and g for a, e, g in ends)
            share *= 1 - gained / risk
            want[arm, month] = (risk, gained, pytest.approx(share))
    got = adoption.time_to_first_item(*frames, CFG).collect()
    assert {(r.sms_received_yn, r.months): (r.at_risk, r.gained, r.share_without) for r in got} == want and len(ends) > 10


def test_item_sets_gained(frames, panel):
    gained = {c: panel[c, CFG.post_month] - panel[c, CFG.pre_month] for c in range(60) if {(c, CFG.pre_month), (c, CFG.post_month)} <= set(panel)}
    counts = Counter((s, c in SENT) for c, g in gained.items() for k in range(3, 17) for s in combinations(sorted(g), k))
    arm = Counter(c in SENT for c in gained)
    want = {}
    for s in {s for s, _ in counts}:
        n = counts[s, True] + counts[s, False]
        if n / len(gained) >= 0.04:
            want[",".join(map(str, s))] = (n, n / len(gained), counts[s, True] / arm[True], counts[s, False] / arm[False])
    month = study_marts(*frames, CFG)["mart_cross_customer_month"]
    got = adoption.item_sets_gained(month, CFG, 0.04).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want != {}
    assert adoption.item_sets_gained(month.limit(0), CFG).count() == 0


def test_item_adoption_order(frames, panel):
    taken = {c: {} for c in range(60)} | {70: {}}
    for (c, m), held in sorted(panel.items(), key=lambda x: x[0][1]):
        for item in held:
            taken[c].setdefault(item, m)
    first = {c: min((m for x, m in panel if x == c), default="") for c in taken}
    taken = {c: {i: m for i, m in items.items() if m != first[c]} for c, items in taken.items()}
    followers, together = Counter(), Counter()
    for items in taken.values():
        for k in range(2, len(items) + 1):
            together.update(combinations(sorted(items), k))
            followers.update(s for s in permutations(items, k) if all(items[a] < items[b] for a, b in zip(s, s[1:], strict=False)))
    want = {">".join(map(str, s)): (n, together[tuple(sorted(s))]) for s, n in followers.items() if n / len(taken) >= 0.03}
    got = adoption.item_adoption_order(frames[0], CFG, 0.03).collect()
    assert {r["items"]: (r.customers, r.took_all) for r in got} == want and any(k.count(">") > 1 for k in want)
    assert all(r.order_share == r.customers / r.took_all for r in got)


def test_adjusted_effect_is_least_squares(frames, panel):
    np = pytest.importorskip("numpy")
    both = [c for c in range(60) if {(c, CFG.pre_month), (c, CFG.post_month)} <= set(panel)]
    y = np.array([len(panel[c, CFG.post_month]) - len(panel[c, CFG.pre_month]) for c in both], float)
    arm = np.array([c in SENT for c in both], float)
    flags = np.array([[i in panel[c, CFG.pre_month] for i in range(1, 17)] for c in both], float)
    month = study_marts(*frames, CFG)["mart_cross_customer_month"]
    got = {r.adjustment: r for r in regression.covariate_adjusted_effect(month, CFG).collect()}
    for name, more in (("none", []), ("pre_items", [flags])):
        x = np.column_stack([arm, np.ones(len(both)), *more])
        coefficients, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
        error = np.sqrt(((y - x @ coefficients) ** 2).sum() / (len(both) - rank) * np.linalg.pinv(x.T @ x)[0, 0])
        r = got[name]
        assert (r.customers, r.effect, r.standard_error) == (len(both), pytest.approx(coefficients[0]), pytest.approx(error))
        assert (r.lower, r.upper) == (pytest.approx(r.effect - 1.96 * error), pytest.approx(r.effect + 1.96 * error))
    alone = regression.covariate_adjusted_effect(month.filter("sms_received_yn = 1"), CFG).collect()
    assert [tuple(r)[2:] for r in alone] == [(None,) * 4] * 2
    assert [r.customers for r in regression.covariate_adjusted_effect(month.limit(0), CFG).collect()] == [0, 0]
    two = regression.covariate_adjusted_effect(month.filter(f"customer_id in ({both[0]}, {next(c for c in both if (c in SENT) != (both[0] in SENT))})"), CFG).first()
    assert two.effect is not None and two.standard_error is None
