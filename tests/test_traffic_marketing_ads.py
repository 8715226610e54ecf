import pytest

from tests.oracle import assert_same
from tidewater.plans import ads, marketing, shop_log, traffic

CASES = [
    (traffic.page_views, traffic.PAGE_VIEWS_SQL),
    (traffic.unique_visitors, traffic.UNIQUE_VISITORS_SQL),
    (traffic.unique_visitors_running, traffic.UNIQUE_VISITORS_RUNNING_SQL),
    (traffic.hourly_page_views, traffic.HOURLY_PAGE_VIEWS_SQL),
    (traffic.hourly_unique_visitors, traffic.HOURLY_UNIQUE_VISITORS_SQL),
    (traffic.behavior_counts_by_category, traffic.BEHAVIOR_COUNTS_BY_CATEGORY_SQL),
    (marketing.marketing_by_channel, marketing.MARKETING_BY_CHANNEL_SQL),
    (marketing.marketing_by_behavior, marketing.MARKETING_BY_BEHAVIOR_SQL),
    (marketing.marketing_channel_hourly, marketing.MARKETING_CHANNEL_HOURLY_SQL),
    (ads.ad_clicks_by_province, ads.AD_CLICKS_BY_PROVINCE_SQL),
    (ads.ad_clicks_province_hourly, ads.AD_CLICKS_PROVINCE_HOURLY_SQL),
    (shop_log.ad_purchase_attribution, shop_log.AD_PURCHASE_ATTRIBUTION_SQL),
    (shop_log.ad_click_blacklist, shop_log.AD_CLICK_BLACKLIST_SQL),
    (shop_log.traffic_running_counts, shop_log.TRAFFIC_RUNNING_COUNTS_SQL),
    (shop_log.hot_items, shop_log.HOT_ITEMS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, fn, sql):
    assert_same(fn(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_approx_visitors_within_bounds(spark, sf_mid):
    got = {r["window_start"]: r["uv_approx"] for r in
           traffic.approx_hourly_unique_visitors(spark, sf_mid).collect()}
    exact = {r["window_start"]: r["uv"] for r in traffic.hourly_unique_visitors(spark, sf_mid).collect()}
    assert got.keys() == exact.keys()
    for hour, uv in exact.items():
        if uv < 100:
            assert got[hour] == uv
        else:
            assert abs(got[hour] - uv) <= 0.05 * uv


def test_page_views_empty_input_gives_zero(spark, tmp_path):
    from tidewater.schemas import USER_BEHAVIOR
    spark.createDataFrame([], USER_BEHAVIOR).write.parquet(str(tmp_path / "user_behavior.parquet"))
    assert traffic.page_views(spark, str(tmp_path)).collect()[0]["pv"] == 0


def test_approx_visitors_on_odd_rows(spark, odd_dir):
    got = {r["window_start"]: r["uv_approx"] for r in
           traffic.approx_hourly_unique_visitors(spark, odd_dir).collect()}
    exact = {r["window_start"]: r["uv"] for r in traffic.hourly_unique_visitors(spark, odd_dir).collect()}
    assert got == exact
