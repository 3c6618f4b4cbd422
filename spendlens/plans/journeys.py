"""Questions about the order of events: what came first, what led to what, what falls due when.

Event times decide, never the position of a row. Per-user histories are followed with
:mod:`spendlens.operators.timelines`, so a user with a large share of all rows is no
obstacle. Tables that a query reads more than once are stored in the run's folder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import MONEY_TOTAL, click_field, click_uid, event_time, money, nonblank
from spendlens.operators.ledger import (
    click_ledger,
    ledger,
    loan_ledger,
    profile_ledger,
    purchase_ledger,
    summary_columns,
)
from spendlens.operators.timelines import highest_before, latest_so_far, totals_so_far
from spendlens.plans.activity import _M, _T
from spendlens.plans.lending import LOANS_SQL, MIN_LOAN, PURCHASES_SQL
from spendlens.runtime import run_folder, write_and_reload

PLAN_LENGTHS = ("1", "3", "6", "12")
SCORES = 5
PAUSE_MINUTES = 30


def _stored(df: DataFrame, what: str) -> DataFrame:
    return write_and_reload(df, run_folder(df.sparkSession, what))


def user_click_to_purchase_days(profiles: DataFrame, click_lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each registered user's first click and first purchase, and the calendar days between them.

    ``days`` is negative if the purchase came on an earlier date, and null if either time is missing.
    """
    rows = ledger(profile_ledger(profiles), click_ledger(click_lines), purchase_ledger(purchases))
    users = rows.groupBy("uid").agg(*summary_columns("registered", "first_click", "first_purchase"))
    days = F.datediff(F.to_date("first_purchase"), F.to_date("first_click"))
    return users.where("registered").select("uid", "first_click", "first_purchase", days.alias("days"))


def borrowing_overtakes_spending(purchases: DataFrame, loans: DataFrame, min_loan=MIN_LOAN) -> DataFrame:
    """When each user's borrowing so far first exceeded both ``min_loan`` and their spending so far."""
    rows = ledger(purchase_ledger(purchases), loan_ledger(loans)).where("uid is not null and event_time is not null")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_TOTAL)
    moments = rows.groupBy("uid", "event_time").agg(total("amount").alias("borrowed"), total("price").alias("spent"))
    so_far = totals_so_far(_stored(moments, "moments"), "borrowed", "spent")
    over = so_far.where((F.col("borrowed") > F.lit(min_loan)) & (F.col("borrowed") > F.col("spent")))
    first = over.groupBy("uid").agg(F.min(F.struct("event_time", "borrowed", "spent")).alias("first"))
    return first.select(
        "uid", F.col("first.event_time").alias("since"), *(F.col(f"first.{c}").cast(MONEY_TOTAL).alias(c) for c in ("borrowed", "spent"))
    )


def _score_starts(buyers: DataFrame, measures: dict[str, Column]) -> dict[str, dict[int, Decimal]]:
    """For each measure, the smallest value that earns each score; at most ``SCORES`` values a measure.

    Different values are sorted by ranges, and each range starts with the count of all ranges before it.
    """
    pairs = [F.struct(F.lit(name).alias("measure"), value.cast(MONEY_TOTAL).alias("value")) for name, value in measures.items()]
    counts = buyers.select(F.inline(F.array(*pairs))).groupBy("measure", "value").agg(F.count("*").alias("n"))
    width = int(buyers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = _stored(counts.repartitionByRange(width, "measure", "value").withColumn("range", F.spark_partition_id()), "ranges")
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0)
    sizes = ranges.groupBy("measure", "range").agg(F.sum("n").alias("size"))
    sizes = sizes.select(
        "measure", "range",
        F.coalesce(F.sum("size").over(before("measure").orderBy("range")), none).alias("earlier"),
        F.sum("size").over(Window.partitionBy("measure")).alias("all"),
    )
    lower = F.col("earlier") + F.coalesce(F.sum("n").over(before("measure", "range").orderBy("value")), none)
    scored = ranges.join(sizes, ["measure", "range"]).withColumn("lower", lower)
    score = 1 + F.floor(F.lit(SCORES) * F.col("lower") / F.col("all")).cast("int")
    starts: dict[str, dict[int, Decimal]] = {name: {} for name in measures}
    for row in scored.groupBy("measure", score.alias("score")).agg(F.min("value").alias("start")).collect():
        starts[row["measure"]][row["score"]] = row["start"]
    return starts


def buyer_rfm_scores(purchases: DataFrame) -> DataFrame:
    """Every buyer scored from 1 to 5 on how recently, how often and for how much they bought.

    A score is 1 plus the fifths of all buyers that have a lower value, so equal values score alike.
    A buyer without a readable price ranks below any amount.
    """
    rows = purchase_ledger(purchases).where("uid is not null and event_time is not null")
    buyers = _stored(rows.groupBy("uid").agg(*summary_columns("last_purchase", "purchases", "spend_total")), "buyers")
    measures = {
        "recency_score": F.date_format("last_purchase", "yyyyMMddHHmmss"),
        "frequency_score": F.col("purchases"),
        "spend_score": F.col("spend_total"),
    }
    starts = _score_starts(buyers, measures)

    def score(name: str) -> Column:
        earned = F.lit(1)
        for number, start in sorted(starts[name].items()):
            if number > 1:
                earned = F.when(measures[name].cast(MONEY_TOTAL) >= F.lit(start), F.lit(number)).otherwise(earned)
        return earned.alias(name)

    return buyers.select("uid", "last_purchase", "purchases", "spend_total", *map(score, measures))


def _schedulable() -> Column:
    readable = event_time("loan_time").isNotNull() & money("loan_amount").isNotNull() & nonblank("uid").isNotNull()
    return F.coalesce(readable & F.trim("plannum").isin(*PLAN_LENGTHS), F.lit(False))


def unscheduled_loans(loans: DataFrame) -> DataFrame:
    """Loans without a user, a readable time or amount, or a known plan length, unchanged."""
    return loans.where(~_schedulable())


def _instalments(loans: DataFrame) -> DataFrame:
    """``(uid, taken, parts, amount, number, due)``: every instalment of every schedulable loan, money in millionths.

    Each is an equal part of the amount, cut to two decimals; the last takes the rest.
    """
    plans = loans.where(_schedulable()).select(
        "uid",
        event_time("loan_time").cast("date").alias("taken"),
        F.trim("plannum").cast("int").alias("parts"),
        # Amounts in millionths are whole numbers, so parts are cut exactly.
        (money("loan_amount") * 1_000_000).cast("long").alias("amount"),
    )
    plans = plans.withColumn("part", F.expr("amount div (parts * 10000) * 10000"))
    due = plans.withColumn("number", F.explode(F.sequence(F.lit(1), F.col("parts"))))
    rest = F.col("amount") - F.col("part") * (F.col("parts") - 1)
    value = F.when(F.col("number") == F.col("parts"), rest).otherwise(F.col("part")).cast("decimal(18,0)")
    return due.select("uid", "taken", "parts", "amount", "number", value.alias("due"))


def _money_total(millionths: str) -> Column:
    return (F.col(millionths) * F.lit(Decimal("0.000001"))).cast(MONEY_TOTAL)


def loan_repayment_calendar(loans: DataFrame) -> DataFrame:
    """What each borrower must repay in each month under their instalment plans, which start in the month after the loan."""
    month = F.date_format(F.add_months(F.trunc("taken", "month"), F.col("number")), "yyyy-MM")
    due = _instalments(loans).groupBy("uid", month.alias("month")).agg(F.count("*").alias("instalments"), F.sum("due").alias("total"))
    return due.select("uid", "month", "instalments", _money_total("total").alias("due_total"))


def user_peak_debt(loans: DataFrame) -> DataFrame:
    """The most each borrower owed on any date under their overlapping plans, the first such date and the loans then open.

    Loans and instalments are changes of a user's debt on a date. They are summed per date first, so the
    running total follows at most one row for each date, however many loans a user has.
    """
    due = _instalments(loans).where("amount > 0")
    change = lambda day, debt, loans: F.struct(day.alias("day"), debt.cast("decimal(18,0)").alias("debt"), loans.cast("int").alias("loans"))
    last = F.col("number") == F.col("parts")
    paid = change(F.add_months("taken", F.col("number")), -F.col("due"), F.when(last, -1).otherwise(0))
    taken = F.when(F.col("number") == 1, change(F.col("taken"), F.col("amount"), F.lit(1)))
    changes = due.select("uid", F.explode(F.array(paid, taken)).alias("change")).where("change is not null").select("uid", "change.*")
    days = changes.groupBy("uid", "day").agg(F.sum("debt").alias("debt"), F.sum("loans").alias("loans"))
    so_far = Window.partitionBy("uid").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    debts = days.select("uid", "day", F.sum("debt").over(so_far).alias("debt"), F.sum("loans").over(so_far).alias("loans"))
    first_highest = F.max(F.struct("debt", (-F.unix_date("day")).alias("early"), "day", "loans")).alias("peak")
    peaks = debts.groupBy("uid").agg(first_highest)
    return peaks.select("uid", _money_total("peak.debt").alias("peak_debt"), F.col("peak.day").alias("peak_date"), F.col("peak.loans").alias("open_loans"))


def time_to_first_loan(profiles: DataFrame, purchases: DataFrame, loans: DataFrame) -> DataFrame:
    """How soon after their first purchase users start to borrow, by the Kaplan-Meier estimate.

    Users who have not borrowed yet count as at risk up to the last date of any purchase or loan. Those who
    borrowed before the day of their first purchase are left out.
    """
    rows = ledger(profile_ledger(profiles), purchase_ledger(purchases), loan_ledger(loans))
    users = rows.groupBy("uid").agg(
        *summary_columns("registered", "first_purchase"),
        F.min(F.when(F.col("amount") != 0, F.col("event_time"))).alias("first_loan"),
        F.max("event_time").alias("last_seen"),
    )
    users = _stored(users, "first-events")
    end = users.agg(F.to_date(F.max("last_seen"))).first()[0]
    followed = F.datediff(F.coalesce(F.to_date("first_loan"), F.lit(end).cast("date")), F.to_date("first_purchase"))
    known = users.where("registered and uid is not null and first_purchase is not null").select("first_loan", followed.alias("days")).where("days >= 0")
    # At most one row for each number of days.
    days = known.groupBy("days").agg(F.count("first_loan").alias("borrowers"), F.count("*").alias("users"))
    days = days.select("days", "borrowers", F.sum("users").over(Window.orderBy(F.desc("days"))).alias("at_risk"))
    left = F.product(1 - F.col("borrowers") / F.col("at_risk")).over(Window.orderBy("days"))
    return days.select("days", "at_risk", "borrowers", left.alias("share_without_loan")).where("borrowers > 0")


def page_purchase_credit(click_lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases, buyers and spending credited to the page that the buyer clicked last beforehand.

    A click in the purchase's own second counts; of several in one second the greatest page does.
    Purchases without an earlier click are on a row with a null page.
    """
    clicks = click_lines.select(
        nonblank(click_uid("line")).alias("uid"),
        event_time(click_field("line", 1)).alias("event_time"),
        nonblank(click_field("line", 2)).alias("page"),
    ).where("page is not null")
    bought = purchases.select(
        nonblank("uid").alias("uid"), event_time("buy_time").alias("event_time"), F.lit(1).alias("bought"), money("price").alias("price")
    )
    rows = bought.unionByName(clicks, allowMissingColumns=True).where("uid is not null and event_time is not null")
    moments = rows.groupBy("uid", "event_time").agg(
        F.max("page").alias("clicked"), F.count("bought").alias("purchases"), F.sum("price").alias("spend_total")
    )
    credited = latest_so_far(_stored(moments, "moments"), "clicked", "page").where("purchases > 0")
    sums = [F.sum("purchases").alias("purchases"), F.sum("spend_total").cast(MONEY_TOTAL).alias("spend_total")]
    return (
        credited.groupBy("page", "uid").agg(*sums)
        .groupBy("page").agg(*sums, F.count("*").alias("buyers"))
        .select("page", "purchases", "buyers", "spend_total")
    )


def click_moments(messages: DataFrame) -> DataFrame:
    """``(uid, event_time, page, until, clicks)``: different messages per user, second and page, each a visit of no length.

    ``messages`` has decoded columns ``key`` (the uid) and ``value`` (click time, page, ...); those without a uid or a readable time are skipped.
    """
    clicks = messages.select(
        nonblank("key").alias("uid"),
        event_time(click_field("value", 0)).alias("event_time"),
        nonblank(click_field("value", 1)).alias("page"),
    )
    clicks = clicks.where("uid is not null and event_time is not null")
    moments = clicks.groupBy("uid", "event_time", "page").agg(F.count("*").alias("clicks"))
    return moments.select("uid", "event_time", "page", F.col("event_time").alias("until"), "clicks")


def joined_visits(parts: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Join parts of visits (``event_time`` to ``until``) that lie no further apart than the pause.

    The result is of the same form, with a row for each visit and page, so it may be joined with further parts.
    """
    rows = highest_before(_stored(parts, "visit-parts"), "until", "previous")
    new = F.col("previous").isNull() | (F.col("event_time") - F.col("previous") > F.make_dt_interval(mins=F.lit(pause_minutes)))
    visits = latest_so_far(rows.withColumn("start", F.when(new, F.col("event_time"))), "start", "visit_start")
    joined = visits.groupBy("uid", "visit_start", "page").agg(F.max("until").alias("until"), F.sum("clicks").alias("clicks"))
    return joined.withColumnRenamed("visit_start", "event_time")


def visit_summary(parts: DataFrame) -> DataFrame:
    """One row per visit from its rows per page."""
    visits = parts.groupBy("uid", F.col("event_time").alias("visit_start")).agg(
        F.max("until").alias("visit_end"), F.sum("clicks").alias("clicks"), F.count("page").alias("pages")
    )
    return visits.select("uid", "visit_start", "visit_end", "clicks", "pages")


def click_visits(messages: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Visits of each user: runs of clicks with no longer pause than ``pause_minutes`` between them.

    Messages equal in ``key`` and ``value`` are one click.
    """
    return visit_summary(joined_visits(click_moments(messages.select("key", "value").distinct()), pause_minutes))


# Oracle SQL (DuckDB): one sorted history per user.
_CLICKS = f"""
SELECT uid, {_T.format(c='t')} AS t, page
FROM (SELECT string_split(line, ',')[1] AS uid, string_split(line, ',')[2] AS t, string_split(line, ',')[3] AS page FROM click_lines) x
WHERE uid <> ''"""
_BOUGHT = f"""
SELECT uid, {_T.format(c='buy_time')} AS t, {_M.format(c='price')} AS m FROM ({PURCHASES_SQL}) x
WHERE uid <> '' AND {_T.format(c='buy_time')} IS NOT NULL"""

USER_CLICK_TO_PURCHASE_DAYS_SQL = f"""
WITH c AS (SELECT uid, MIN(t) AS t FROM ({_CLICKS}) x GROUP BY uid), p AS (SELECT uid, MIN(t) AS t FROM ({_BOUGHT}) x GROUP BY uid)
SELECT u.uid, c.t AS first_click, p.t AS first_purchase,
       CAST(date_diff('day', CAST(c.t AS DATE), CAST(p.t AS DATE)) AS INTEGER) AS days
FROM user_profiles u LEFT JOIN c ON c.uid = u.uid LEFT JOIN p ON p.uid = u.uid"""

BORROWING_OVERTAKES_SPENDING_SQL = f"""
WITH e AS (SELECT uid, t, 0 AS b, m AS s FROM ({_BOUGHT}) x
           UNION ALL SELECT uid, {_T.format(c='loan_time')}, {_M.format(c='loan_amount')}, 0 FROM ({LOANS_SQL}) x
           WHERE uid <> '' AND {_T.format(c='loan_time')} IS NOT NULL),
 r AS (SELECT uid, t, SUM(COALESCE(b, 0)) OVER w AS borrowed, SUM(COALESCE(s, 0)) OVER w AS spent
       FROM e WINDOW w AS (PARTITION BY uid ORDER BY t))
SELECT uid, MIN(t) AS since, arg_min(borrowed, t) AS borrowed, arg_min(spent, t) AS spent
FROM r WHERE borrowed > {MIN_LOAN} AND borrowed > spent GROUP BY uid"""

BUYER_RFM_SCORES_SQL = f"""
WITH b AS (SELECT uid, MAX(t) AS last_purchase, COUNT(*) AS purchases, SUM(m) AS spend_total FROM ({_BOUGHT}) x GROUP BY uid),
 r AS (SELECT *, COUNT(*) OVER () AS n, rank() OVER (ORDER BY last_purchase) - 1 AS lr, rank() OVER (ORDER BY purchases) - 1 AS lf,
              rank() OVER (ORDER BY spend_total NULLS FIRST) - 1 AS ls FROM b)
SELECT uid, last_purchase, purchases, spend_total, CAST(1 + 5 * lr // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * lf // n AS INTEGER) AS frequency_score, CAST(1 + 5 * ls // n AS INTEGER) AS spend_score
FROM r"""

LOAN_REPAYMENT_CALENDAR_SQL = f"""
WITH l AS (SELECT uid, {_T.format(c='loan_time')} AS t, {_M.format(c='loan_amount')} AS m, TRY_CAST(trim(plannum) AS INTEGER) AS n
           FROM ({LOANS_SQL}) x WHERE uid <> '' AND trim(plannum) IN ('1', '3', '6', '12')),
 i AS (SELECT *, unnest(range(1, n + 1)) AS k, CAST(CAST(m * 1000000 AS HUGEINT) // (n * 10000) AS DECIMAL(18,0)) * 0.01 AS part
       FROM l WHERE t IS NOT NULL AND m IS NOT NULL)
SELECT uid, strftime(date_trunc('month', t) + to_months(CAST(k AS INTEGER)), '%Y-%m') AS month, COUNT(*) AS instalments,
       SUM(CASE WHEN k = n THEN m - part * (n - 1) ELSE part END) AS due_total
FROM i GROUP BY 1, 2"""

USER_PEAK_DEBT_SQL = f"""
WITH l AS (SELECT uid, CAST({_T.format(c='loan_time')} AS DATE) AS d, {_M.format(c='loan_amount')} AS m, TRY_CAST(trim(plannum) AS INTEGER) AS n
           FROM ({LOANS_SQL}) x WHERE uid <> '' AND trim(plannum) IN ('1', '3', '6', '12')),
 g AS (SELECT *, CAST(CAST(m * 1000000 AS HUGEINT) // (n * 10000) AS DECIMAL(18,0)) * 0.01 AS part FROM l WHERE d IS NOT NULL AND m > 0),
 i AS (SELECT *, unnest(range(1, n + 1)) AS k FROM g),
 c AS (SELECT uid, d, m AS debt, 1 AS loans FROM g
       UNION ALL SELECT uid, CAST(d + to_months(CAST(k AS INTEGER)) AS DATE), -CASE WHEN k = n THEN m - part * (n - 1) ELSE part END,
                        CASE WHEN k = n THEN -1 ELSE 0 END FROM i),
 t AS (SELECT uid, d, SUM(debt) AS debt, SUM(loans) AS loans FROM c GROUP BY uid, d),
 r AS (SELECT uid, d, SUM(debt) OVER w AS debt, SUM(loans) OVER w AS loans FROM t WINDOW w AS (PARTITION BY uid ORDER BY d))
SELECT uid, debt AS peak_debt, d AS peak_date, CAST(loans AS BIGINT) AS open_loans
FROM r QUALIFY row_number() OVER (PARTITION BY uid ORDER BY debt DESC, d) = 1"""

TIME_TO_FIRST_LOAN_SQL = f"""
WITH l AS (SELECT uid, CAST({_T.format(c='loan_time')} AS DATE) AS d, {_M.format(c='loan_amount')} AS m FROM ({LOANS_SQL}) x),
 p AS (SELECT uid, CAST({_T.format(c='buy_time')} AS DATE) AS d FROM ({PURCHASES_SQL}) x),
 e AS (SELECT MAX(d) AS d FROM (SELECT d FROM l UNION ALL SELECT d FROM p) x),
 u AS (SELECT uid, (SELECT MIN(d) FROM p WHERE p.uid = u.uid) AS bought, (SELECT MIN(d) FROM l WHERE l.uid = u.uid AND m <> 0) AS borrowed
       FROM user_profiles u),
 f AS (SELECT borrowed, date_diff('day', bought, COALESCE(borrowed, (SELECT d FROM e))) AS days FROM u WHERE bought IS NOT NULL),
 g AS (SELECT days, COUNT(borrowed) AS borrowers, COUNT(*) AS n FROM f WHERE days >= 0 GROUP BY days),
 r AS (SELECT days, borrowers, SUM(n) OVER (ORDER BY days DESC) AS at_risk FROM g)
SELECT CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, borrowers, product(1 - borrowers / at_risk) OVER (ORDER BY days) AS share_without_loan
FROM r QUALIFY borrowers > 0"""

PAGE_PURCHASE_CREDIT_SQL = f"""
WITH c AS (SELECT uid, t, MAX(page) AS page FROM ({_CLICKS}) x WHERE page <> '' AND t IS NOT NULL GROUP BY uid, t),
 p AS ({_BOUGHT})
SELECT c.page, COUNT(*) AS purchases, COUNT(DISTINCT p.uid) AS buyers, SUM(p.m) AS spend_total
FROM p ASOF LEFT JOIN c ON p.uid = c.uid AND p.t >= c.t GROUP BY c.page"""

CLICK_VISITS_SQL = f"""
WITH m AS (SELECT DISTINCT decode(key) AS uid, decode(value) AS v FROM click_messages),
 s AS (SELECT uid, string_split(v, ',')[1] AS t, NULLIF(string_split(v, ',')[2], '') AS page FROM m WHERE uid <> ''),
 c AS (SELECT uid, {_T.format(c='t')} AS t, page FROM s WHERE {_T.format(c='t')} IS NOT NULL),
 g AS (SELECT *, COALESCE(t - lag(t) OVER (PARTITION BY uid ORDER BY t) > INTERVAL {PAUSE_MINUTES} MINUTE, true) AS new FROM c),
 n AS (SELECT *, SUM(CAST(new AS INTEGER)) OVER (PARTITION BY uid ORDER BY t) AS visit FROM g)
SELECT uid, MIN(t) AS visit_start, MAX(t) AS visit_end, COUNT(*) AS clicks, COUNT(DISTINCT page) AS pages
FROM n GROUP BY uid, visit"""
