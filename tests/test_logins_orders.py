import pytest

from tests.oracle import assert_same
from tidewater.plans import logins, orders

CASES = [
    (logins.login_fail_consecutive, logins.LOGIN_FAIL_CONSECUTIVE_SQL),
    (logins.login_fail_relaxed, logins.LOGIN_FAIL_RELAXED_SQL),
    (logins.login_fail_arrival, logins.LOGIN_FAIL_ARRIVAL_SQL),
    (orders.order_pay_status, orders.ORDER_PAY_STATUS_SQL),
    (orders.order_pay_match, orders.ORDER_PAY_MATCH_SQL),
    (orders.order_pay_timeout, orders.ORDER_PAY_TIMEOUT_SQL),
    (orders.order_status_daily, orders.ORDER_STATUS_DAILY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, fn, sql):
    assert_same(fn(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_status_partitions_creates(spark, sf_mid):
    st = orders.order_pay_status(spark, sf_mid)
    paid = orders.order_pay_match(spark, sf_mid).select("create_seq")
    timeout = orders.order_pay_timeout(spark, sf_mid).select("create_seq")
    assert st.where("status = 'paid'").select("create_seq").exceptAll(paid).count() == 0
    assert st.where("status = 'timeout'").select("create_seq").exceptAll(timeout).count() == 0
