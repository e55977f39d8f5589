"""Hand-computed cases: thresholds on both sides and the documented quirks.

All ids, names and times below are made up for the tests.
"""

from collections import Counter
from datetime import date, datetime

import pytest

from revlens.config import Settings
from revlens.plans.models import RevOpsModels
from tests.tables import core

A = "acct-a"
PLAN_299 = {"plan_id": "p299", "plan_name": "Pro", "billing_cycle": "monthly", "mrr": 299}
PLAN_29 = {"plan_id": "p29", "plan_name": "Starter", "billing_cycle": "monthly", "mrr": 29}


def account(aid=A, created="2023-06-01 00:00:00", updated="2023-06-02 00:00:00", **kw):
    return {"account_id": aid, "created_at": created, "updated_at": updated, **kw}


def one(df, **where):
    rows = [r for r in df.collect() if all(r[k] == v for k, v in where.items())]
    assert len(rows) == 1, rows
    return rows[0]


def test_g1_account_without_related_rows(spark):
    m = RevOpsModels(core(spark, accounts=[account()]))
    s = one(m.account_score)
    assert (s.mrr, s.usage_score, s.cs_interaction_score, s.product_adoption_score) == (0, 0, 90, 0)
    assert s.nps_normalized is None and s.churn_risk_score == 60 and s.health_score == 30
    sig = one(m.account_signals)
    assert (sig.churn_risk, sig.product_adoption_status, sig.csm_alert_flag, sig.renewal_risk) == (
        "medium", "poor", 1, "low")
    act = one(m.activation_cohort)
    assert act.events_30d == 1 and act.active_days_30d == 0 and act.activated is False
    lab = one(m.churn_labels)
    assert lab.churn_label == 1 and lab.churn_date is None and lab.inactivity_90d is True
    assert lab.has_inactive_subscription is None
    null_rows = [r for r in m.monthly_funnel.collect() if r.month is None]
    assert [(r.churns, r.accounts) for r in null_rows] == [(1, 0)]
    assert one(m.customer_360).contact_count is None


def g2_core(spark):
    usage = []
    for i in range(25):
        day = 1 + (i % 15)
        usage.append({"event_id": f"u{i}", "account_id": A, "contact_id": f"c{i % 2}",
                      "event_timestamp": f"2023-12-{day + 2:02d} 10:00:00"})
    logins = [{"login_event_id": f"l{i}", "account_id": A, "login_time": "2023-12-20 08:00:00"} for i in range(12)]
    tickets = [
        {"ticket_id": "t1", "account_id": A, "ticket_priority": "high",
         "created_at": "2023-12-01 00:00:00", "closed_at": "2023-12-02 12:00:00"},
        {"ticket_id": "t2", "account_id": A, "ticket_priority": "High",
         "created_at": "2023-11-01 00:00:00", "closed_at": "2023-11-02 12:30:00"},
    ]
    nps = [{"nps_id": "n1", "account_id": A, "score": 8, "response_timestamp": "2023-12-10 00:00:00"}]
    subs = [{"subscription_id": "s1", "account_id": A, "plan_id": "p299", "is_active": True,
             "renewal_date": "2024-06-01 00:00:00"}]
    return core(spark, accounts=[account()], usage_events=usage, login_events=logins,
                support_tickets=tickets, nps_responses=nps, subscriptions=subs, plans=[PLAN_299])


def test_g2_account_score_formula(spark):
    s = one(RevOpsModels(g2_core(spark)).account_score)
    assert (s.usage_score, s.cs_interaction_score, s.product_adoption_score, s.nps_normalized) == (47, 81, 45, 54)
    assert s.churn_risk_score == pytest.approx(41.2) and s.health_score == pytest.approx(52.7)
    assert s.mrr == 299


def test_g3_gap_between_bands_is_low(spark):
    usage = [{"event_id": f"u{i}", "account_id": A, "event_timestamp": f"2023-12-2{i} 10:00:00"} for i in range(2)]
    tickets = [{"ticket_id": f"t{i}", "account_id": A, "created_at": "2023-12-01 00:00:00"} for i in range(2)]
    m = RevOpsModels(core(spark, accounts=[account()], usage_events=usage, support_tickets=tickets))
    assert one(m.account_score).churn_risk_score == pytest.approx(69.33)
    assert one(m.account_signals).churn_risk == "low"
    assert one(m.churn_risk_push).risk_bucket == "low"


def test_g4_support_score_can_be_negative(spark):
    tickets = [{"ticket_id": f"t{i}", "account_id": A, "ticket_priority": "low",
                "created_at": "2023-12-01 00:00:00"} for i in range(30)]
    s = one(RevOpsModels(core(spark, accounts=[account()], support_tickets=tickets)).account_score)
    assert s.cs_interaction_score == -30


def test_g5_contact_scores_and_engagement(spark):
    contact = {"contact_id": "c1", "account_id": A, "lifecycle_stage": "MQL"}
    logins = [{"login_event_id": f"l{i}", "contact_id": "c1", "account_id": A,
               "login_time": "2023-12-20 08:00:00"} for i in range(4)]
    usage = [{"event_id": f"u{i}", "contact_id": "c1", "account_id": A,
              "event_timestamp": f"2023-12-{10 + (i % 6)} 10:00:00"} for i in range(7)]
    m = RevOpsModels(core(spark, accounts=[account()], contacts=[contact, contact, {
        "contact_id": "c2", "account_id": A, "lifecycle_stage": " mql"}],
        login_events=logins, usage_events=usage))
    c = one(m.contact_score, contact_id="c1")
    assert (c.contact_engagement_score, c.lifecycle_score, c.product_activity_score) == (30, 50, 35)
    assert one(m.contact_score, contact_id="c2").lifecycle_score == 40
    e = one(m.contact_engagement, contact_id="c1")
    assert (e.engagement_level, e.next_best_action) == ("medium", "demo")
    assert one(m.contact_engagement, contact_id="c2").next_best_action == "email"


@pytest.mark.parametrize("touches,source,medium,expected,status,pql", [
    (4, "Referral", "cpc", (80, 80, 80), "hot", 1),
    (2, "Paid Search", "cpc", (40, 40, 40), "warm", 0),
    (0, "referral", "CPC", (0, 30, 12), "cold", 0),
])
def test_g6_g7_lead_scores(spark, touches, source, medium, expected, status, pql):
    lead = {"lead_id": "L1", "source": source, "utm_medium": medium, "created_at": "2023-01-01 00:00:00"}
    t = [{"feature_event_id": f"t{i}", "lead_id": "L1", "touch_time": "2023-12-15 00:00:00"} for i in range(touches)]
    t.append({"feature_event_id": "old", "lead_id": "L1", "touch_time": "2023-11-01 00:00:00"})
    m = RevOpsModels(core(spark, leads=[lead], marketing_touches=t))
    s = one(m.lead_score)
    assert (s.behavioral_score, s.demographic_score, s.total_score) == expected
    a = one(m.lead_activation)
    assert (a.activation_status, a.pql_flag) == (status, pql)


def test_g8_nps_summary(spark):
    nps = [
        {"nps_id": "n1", "account_id": A, "score": 9, "response_timestamp": "2023-11-01 00:00:00"},
        {"nps_id": "n2", "account_id": A, "score": 7, "response_timestamp": "2023-11-02 00:00:00"},
        {"nps_id": "n3", "account_id": A, "score": None, "response_timestamp": "2023-11-03 00:00:00"},
        {"nps_id": "n4", "account_id": A, "score": 2, "response_timestamp": "2023-11-04 00:00:00"},
        {"nps_id": "n0", "account_id": A, "score": 10, "response_timestamp": None},
    ]
    s = one(RevOpsModels(core(spark, accounts=[account()], nps_responses=nps)).account_nps)
    assert s.latest_nps_score == 2 and s.nps_90d_avg == 6
    assert (s.promoter_count, s.detractor_count, s.passive_count) == (1, 2, 1)


def test_g9_deal_on_idle_account(spark):
    opp = {"oppt_id": "o1", "account_id": A, "created_at": "2023-11-01 09:00:00", "amount": 100}
    m = RevOpsModels(core(spark, accounts=[account()], opportunities=[opp]))
    h = one(m.opportunity_health)
    assert (h.time_in_stage_risk, h.engagement_risk) == (50, 40)
    assert h.account_health_risk == pytest.approx(14) and h.health_score == pytest.approx(16)


def test_g10_product_adoption(spark):
    accounts = [account(f"a{i}") for i in range(4)]
    uses = [{"feature_event_id": f"f{i}", "account_id": "a0", "product_id": "p1",
             "used_at": "2023-12-20 10:00:00"} for i in range(3)]
    uses.append({"feature_event_id": "f9", "account_id": "a1", "product_id": "p1", "used_at": "2023-12-21 10:00:00"})
    products = [{"product_id": "p1"}, {"product_id": "p2"}]
    m = RevOpsModels(core(spark, accounts=accounts, feature_adoption=uses, products=products))
    p = one(m.product_adoption, product_id="p1")
    assert (p.active_accounts_30d, p.total_uses_30d, p.avg_uses_per_account, p.adoption_score) == (2, 4, 2, 38)
    assert one(m.product_adoption, product_id="p2").adoption_score == 0


@pytest.mark.parametrize("renewal,churn,expected", [
    ("2024-01-02 00:00:00", False, 60), ("2024-01-01 12:00:00", False, 10), ("2024-01-01 12:00:00", True, 0),
])
def test_g11_subscription_health(spark, renewal, churn, expected):
    sub = {"subscription_id": "s1", "account_id": A, "plan_id": "p29", "is_active": True, "renewal_date": renewal}
    ce = [{"churn_event_id": "ch1", "account_id": A, "event_date": "2023-12-01 00:00:00"}] if churn else []
    h = one(RevOpsModels(core(spark, subscriptions=[sub], plans=[PLAN_29], churn_events=ce)).subscription_health)
    assert h.sub_health_score == expected


def test_g12_billing_expansion(spark):
    bills = [
        {"billing_id": "b1", "account_id": A, "amount": 500, "billing_date": "2023-01-10 00:00:00"},
        {"billing_id": "b2", "account_id": A, "amount": 560, "billing_date": "2023-03-10 00:00:00"},
        {"billing_id": "b3", "account_id": A, "amount": 600, "billing_date": "2023-04-10 00:00:00"},
        {"billing_id": "b4", "account_id": None, "amount": 10, "billing_date": None},
    ]
    rows = RevOpsModels(core(spark, billing_events=bills)).expansion_cohort.collect()
    assert [(r.expansion_month, r.prev_month_billed, r.delta_billed, r.pct_change) for r in rows] == [
        (date(2023, 3, 1), 500, 60, 12)]


def test_g13_row_multiplication(spark):
    subs = [{"subscription_id": f"s{i}", "account_id": A, "plan_id": "p29", "is_active": True,
             "renewal_date": "2024-03-01 00:00:00"} for i in range(2)]
    bills = [{"billing_id": "b1", "account_id": A, "amount": 100, "billing_date": "2023-12-10 00:00:00"}]
    m = RevOpsModels(core(spark, accounts=[account()], subscriptions=subs, plans=[PLAN_29], billing_events=bills))
    assert m.expansion_cohort.count() == 2 and m.customer_360.count() == 2 and m.account_signals.count() == 2
    assert m.customer_360_single_grain.count() == 1
    assert m.executive_dashboard.count() == 8 and m.revenue_expansion.count() == 4
    single = RevOpsModels(m.core, Settings(single_grain=True))
    assert single.executive_dashboard.count() == 2 and single.revenue_expansion.count() == 2


def test_g14_usage_and_features_without_login(spark):
    contacts = [{"contact_id": f"c{i}", "account_id": A} for i in range(3)]
    usage = [{"event_id": "u1", "account_id": A, "event_timestamp": "2023-12-10 10:00:00"}]
    feats = [{"feature_event_id": "f1", "account_id": A, "product_id": "p", "used_at": "2023-12-10 11:00:00"}]
    m = RevOpsModels(core(spark, accounts=[account()], contacts=contacts, usage_events=usage, feature_adoption=feats))
    rows = m.engagement_usage.collect()
    assert len(rows) == 6
    assert Counter((r.usage_events, r.feature_uses) for r in rows) == Counter({(None, 1): 3, (1, None): 3})


def test_g15_whole_elapsed_days(spark):
    opps = [{"oppt_id": "o1", "account_id": A, "created_at": "2023-11-16 12:00:00", "amount": 10},
            {"oppt_id": "o2", "account_id": A, "created_at": "2023-11-16 00:00:00", "amount": 10},
            {"oppt_id": "o3", "account_id": A, "created_at": "2023-12-20 00:00:00", "amount": 50000}]
    m = RevOpsModels(core(spark, accounts=[account()], opportunities=opps))
    alerts = {r.oppt_id: r.alert_type for r in m.opportunity_alerts.collect()}
    assert alerts == {"o1": "close_loss_risk", "o2": "stalling", "o3": "high_value"}


def test_g16_window_has_no_upper_bound(spark):
    usage = [{"event_id": f"u{i}", "account_id": A, "event_timestamp": t} for i, t in enumerate(
        ["2023-12-01 23:59:00", "2023-12-02 00:00:00", "2024-02-01 00:00:00"])]
    c = core(spark, accounts=[account()], usage_events=usage)
    assert one(RevOpsModels(c).customer_360).usage_events_30d == 2
    bounded = Settings(window_end_exclusive=True)
    assert one(RevOpsModels(c, bounded).customer_360).usage_events_30d == 1


@pytest.mark.parametrize("last,inactive", [("2023-10-03 00:00:00", True), ("2023-10-03 00:01:00", False)])
def test_g17_inactivity_boundary(spark, last, inactive):
    usage = [{"event_id": "u1", "account_id": A, "event_timestamp": last}]
    logins = [{"login_event_id": "l1", "account_id": A, "login_time": last}]
    lab = one(RevOpsModels(core(spark, accounts=[account()], usage_events=usage, login_events=logins)).churn_labels)
    assert lab.inactivity_90d is inactive
    assert lab.last_usage_ts == datetime.strptime(last, "%Y-%m-%d %H:%M:%S")


@pytest.mark.parametrize("last,activated", [("2023-03-31 12:00:00", True), ("2023-03-31 12:01:00", False)])
def test_g18_activation_window(spark, last, activated):
    usage = [{"event_id": f"u{i}", "account_id": A, "event_timestamp": t}
             for i, t in enumerate(["2023-03-01 12:00:00", "2023-03-10 08:00:00", last])]
    versions = [account(created="2023-03-01 12:00:00", updated="2023-03-02 00:00:00"),
                account(created="2023-03-01 12:00:00", updated=None, lifecycle_stage="old")]
    act = one(RevOpsModels(core(spark, accounts=versions, usage_events=usage)).activation_cohort)
    assert act.activated is activated
    assert act.activation_date == (date(2023, 3, 1) if activated else None)
    assert act.days_to_first_event == 0 and act.cohort_month == date(2023, 3, 1)


def test_funnel_null_months_stay_apart(spark):
    accounts = [account("a1", created=None), account("a2", created="2023-05-05 00:00:00")]
    leads = [{"lead_id": "L1", "created_at": None}, {"lead_id": "L2", "created_at": "2023-05-01 00:00:00"}]
    rows = RevOpsModels(core(spark, accounts=accounts, leads=leads)).monthly_funnel.collect()
    nulls = sorted((r.leads, r.accounts, r.churns) for r in rows if r.month is None)
    assert nulls == [(0, 0, 2), (0, 1, 0), (1, 0, 0)]
    may = one(RevOpsModels(core(spark, accounts=accounts, leads=leads)).monthly_funnel, month=date(2023, 5, 1))
    assert (may.leads, may.accounts, may.accounts_per_contact) == (1, 1, None)


def test_opt_in_corrections_leave_defaults_alone(spark):
    usage = [{"event_id": f"u{i}", "account_id": A, "event_timestamp": f"2023-12-2{i} 10:00:00"} for i in range(2)]
    tickets = [{"ticket_id": f"t{i}", "account_id": A, "created_at": "2023-12-01 00:00:00"} for i in range(2)]
    c = core(spark, accounts=[account(), account("acct-b")], usage_events=usage, support_tickets=tickets)
    fixed = RevOpsModels(c, Settings(true_zero_events=True, contiguous_bands=True))
    assert one(fixed.account_signals, account_id=A).churn_risk == "medium"
    assert one(fixed.churn_risk_push, account_id=A).risk_bucket == "medium"
    assert one(fixed.activation_cohort, account_id="acct-b").events_30d == 0
    default = RevOpsModels(c)
    assert one(default.account_signals, account_id=A).churn_risk == "low"
    assert one(default.activation_cohort, account_id="acct-b").events_30d == 1


def test_two_clocks(spark):
    usage = [{"event_id": "u1", "account_id": A, "event_timestamp": "2023-12-20 10:00:00"}]
    opp = [{"oppt_id": "o1", "account_id": A, "created_at": "2023-12-25 00:00:00", "amount": 10}]
    sub = [{"subscription_id": "s1", "account_id": A, "plan_id": "p29", "is_active": True,
            "renewal_date": "2024-03-01 00:00:00"}]
    c = core(spark, accounts=[account()], usage_events=usage, opportunities=opp, subscriptions=sub, plans=[PLAN_29])
    same = RevOpsModels(c)
    assert one(same.opportunity_health).engagement_risk == 0
    assert one(same.subscription_health).days_to_renewal == 60
    later = RevOpsModels(c, Settings(now=datetime(2024, 2, 1)))
    assert one(later.opportunity_health).engagement_risk == 40
    assert one(later.subscription_health).days_to_renewal == 29
    # The reporting date still drives the windows and the deal age.
    assert one(later.account_score).usage_score == one(same.account_score).usage_score
    assert one(later.opportunity_health).time_in_stage_risk == 10
    assert one(later.opportunity_health).updated_at == datetime(2024, 2, 1)


def test_bounded_windows_exclude_later_rows(spark):
    usage = [{"event_id": f"u{i}", "account_id": A, "contact_id": "c1", "event_timestamp": t}
             for i, t in enumerate(["2023-12-20 10:00:00", "2024-01-05 10:00:00"])]
    logins = [{"login_event_id": "l1", "account_id": A, "login_time": "2024-01-02 08:00:00"}]
    c = core(spark, accounts=[account()], usage_events=usage, login_events=logins)
    open_ended = one(RevOpsModels(c).account_score)
    bounded = one(RevOpsModels(c, Settings(window_end_exclusive=True)).account_score)
    assert open_ended.usage_score == pytest.approx(0.8 * 2 + 2 + 6)
    assert bounded.usage_score == pytest.approx(0.8 * 1 + 1 + 6)
    assert open_ended.product_adoption_score == pytest.approx(r2_py(5 / 3 + 10 / 3))
    assert bounded.product_adoption_score == pytest.approx(r2_py(5 / 3))


def r2_py(x: float) -> float:
    return round(x + 1e-9, 2)
