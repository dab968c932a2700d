"""Feed pages to typed rows, on small hand-written pages with awkward values."""

import datetime as dt
import json

from paddock.operators import normalize
from paddock.sources import feeds

FETCHED = dt.datetime(2024, 1, 7, 6, 0, 0)


def item(**overrides):
    # A made-up result item in the first field dialect.
    base = {"rcDate": 20240106, "meet": "서울", "rcNo": 1, "hrNo": "0000101", "hrName": "Alpha", "jkNo": "000201",
            "jkName": "Rider A", "trNo": "000301", "trName": "Trainer A", "owNo": 401, "owName": "Owner A",
            "rcDist": 1200, "rcName": "일반", "track": "건조", "weather": "맑음", "chulNo": 3, "wgHr": "480(+3)",
            "budam": "핸디캡", "wgBudam": 54.5, "rating": 0, "ord": 1, "rcTime": 74.8, "winOdds": 2.5, "ilsu": 1}
    base.update(overrides)
    return {k: v for k, v in base.items() if v is not ...}


def page(items, page_no=1, raw=None):
    body = raw if raw is not None else json.dumps({"response": {"body": {"items": {"item": items}}}})
    return ("race_result", 1, "202401", page_no, body, FETCHED)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, "feed string, meet int, month string, page int, body string, "
                                       "fetched_at timestamp_ntz")


def test_envelopes(spark):
    rows = [page([item(), item(hrNo="0000102")]), page(item(hrNo="0000103"), 2),
            page(None, 3, raw='{"response": {"body": {"items": ""}}}'),
            page(None, 4, raw='{"response": {"header": {"resultCode": "00"}}}'),
            page(None, 5, raw="<html><body>Service unavailable</body></html>")]
    items = feeds.feed_items(pages_df(spark, rows)).orderBy("page", "pos").collect()
    assert [(r["page"], r["pos"]) for r in items] == [(1, 0), (1, 1), (2, 0)]
    assert json.loads(items[2]["item"])["hrNo"] == "0000103"
    assert '"wgBudam":54.5' in items[0]["item"]


def entries_of(spark, items):
    valid = normalize.valid_items(normalize.result_items(pages_df(spark, [page(items)])))
    return {r["horse_id"]: r for r in normalize.normalize_entries(valid).collect()}


def test_weight_rating_and_rank_parsing(spark):
    cases = {
        "1": dict(wgHr="480(+3)"), "2": dict(wgHr="480(-12)"), "3": dict(wgHr="480()"), "4": dict(wgHr=""),
        "5": dict(wgHr="()"), "6": dict(wgHr="(2)"), "7": dict(wgHr="480"), "8": dict(wgHr=...),
        "9": dict(rating="0"), "10": dict(rating="-"), "11": dict(wgBudam="54.5"), "12": dict(ord=...),
        "13": dict(ord=0),
    }
    got = entries_of(spark, [item(hrNo=k, **v) for k, v in cases.items()])
    weights = {k: (got[k]["horse_weight"], got[k]["horse_weight_diff"]) for k in "12345678"}
    assert weights == {"1": (480, 3), "2": (480, -12), "3": (480, 0), "4": (469, 0), "5": (469, 0),
                       "6": (None, 2), "7": (480, 0), "8": (469, 0)}
    assert got["1"]["horse_rating"] == 31.0 and got["9"]["horse_rating"] == 0.0 and got["10"]["horse_rating"] is None
    assert got["1"]["budam_weight"] == 54 and got["11"]["budam_weight"] == 0
    assert got["1"]["final_rank"] == 1 and got["12"]["final_rank"] is None and got["13"]["final_rank"] is None
    assert got["1"]["finish_time"] == 74.8 and got["1"]["win_odds"] == 2.5


def test_required_keys_and_dialects(spark):
    items = [item(hrNo="a"), item(hrNo="b", rcDate=20240230), item(hrNo="c", rcNo=0), item(hrNo="d", owNo=""),
             item(hrNo=..., hrno="e", prtr="009", prow="077", trNo=...), item(hrNo="f", meet="  서울 ")]
    valid = normalize.valid_items(normalize.result_items(pages_df(spark, [page(items)])))
    got = {r["horse_id"]: r for r in valid.collect()}
    assert set(got) == {"a", "e", "f"}
    assert got["a"]["owner_id"] == "401" and got["e"]["trainer_id"] == "009" and got["e"]["owner_id"] == "077"
    assert got["f"]["meet_code"] == "서울"


def test_first_seen_race_row_and_stub_names(spark):
    rows = [page([item(hrNo="a", rcDist=1200, hrName="")]), page([item(hrNo="b", rcDist=1400)], 2)]
    valid = normalize.valid_items(normalize.result_items(pages_df(spark, rows)))
    races = normalize.normalize_races(valid).collect()
    assert len(races) == 1 and races[0]["race_distance"] == 1200 and races[0]["total_horses"] == 11
    stubs = {(r["kind"], r["id"]): r["name"] for r in normalize.master_stubs(valid).collect()}
    assert stubs[("horse", "a")] == "Horse_a" and stubs[("owner", "401")] == "Owner A"


def test_age_in_completed_years(spark):
    # A made-up horse page; born on a leap day.
    body = json.dumps({"response": {"body": {"items": {"item": [
        {"hrNo": "1", "hrName": "X", "birthday": "20200229", "sex": "수컷", "rank": "A"},
        {"hrNo": "2", "birthday": "2020-02-29"}]}}}})
    pages = spark.createDataFrame([("horse", None, 1, body, FETCHED)],
                                  "feed string, horse_id string, page int, body string, fetched_at timestamp_ntz")
    before = {r["horse_id"]: r for r in normalize.normalize_horses(pages, "2023-02-28").collect()}
    after = {r["horse_id"]: r for r in normalize.normalize_horses(pages, "2023-03-01").collect()}
    assert before["1"]["age"] == 2 and after["1"]["age"] == 3 and before["2"]["age"] == 0
    assert before["2"]["breed"] == "Thoroughbred" and before["2"]["name"] == ""


def test_budam_codes(spark):
    from paddock.operators import prepare
    df = spark.createDataFrame([("별정a",), ("별정A",), (None,), ("마령",), (" 마령",)], "budam string")
    got = [r[0] for r in df.select(prepare.budam_code()).collect()]
    assert got == [2, 0, 0, 1, 0]


def test_keep_first_takes_the_earliest_landed_row(spark):
    early = FETCHED - dt.timedelta(hours=1)
    landed = [  # (fetched_at, page, items) with repeated runner keys across pages and fetches
        (FETCHED, 1, [item(hrNo="0000101", ord=1), item(hrNo="0000102", ord=2)]),
        (FETCHED, 2, [item(hrNo="0000101", ord=3), item(hrNo="0000103", ord=4)]),
        (early, 7, [item(hrNo="0000102", ord=5)]),
    ]
    rows = [("race_result", 1, "202401", p, json.dumps({"response": {"body": {"items": {"item": its}}}}), at)
            for at, p, its in landed]
    entries = normalize.normalize_entries(normalize.valid_items(normalize.result_items(pages_df(spark, rows))))
    got = {r["horse_id"]: (r["final_rank"], r["page"], r["dropped"]) for r in normalize.keep_first(entries).collect()}
    seen = {}
    for at, p, its in landed:
        for pos, it in enumerate(its):
            seen.setdefault(it["hrNo"], []).append(((at, p, pos), it["ord"], p))
    want = {}
    for hr, found in seen.items():
        first = min(found)
        want[hr] = (first[1], first[2], len(found) - 1)
    assert got == want
