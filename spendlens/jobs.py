"""Ready-to-run jobs: each takes a Spark session and a folder of input tables.

Every function here reads the tables it needs from ``data_dir`` (one
``<name>.parquet`` per table; pass a :class:`spendlens.sources.DataFolder`
instead of a path for one folder per table),
runs one query from :mod:`spendlens.plans` or :mod:`spendlens.streaming`,
performs the job's own output steps (text lines, typed tables, quarantine
folders, previews), and returns the result as a DataFrame.

Outputs go to a new folder per run under ``spark.checkpoint.dir`` (see
:mod:`spendlens.runtime`). When a job writes its result, the returned
DataFrame is read back from the written table, so collecting it does not
run the query a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from spendlens.plans import (
    activity,
    approx,
    baskets,
    breakdowns,
    clicks,
    deliveries,
    forecast,
    identities,
    journeys,
    lending,
    loading,
    page_paths,
    segments,
    summaries,
)
from spendlens.runtime import run_folder, write_and_reload
from spendlens.sinks import format_line, write_lines, write_table
from spendlens.sinks import MessageSink
from spendlens.sources import TABLE_NAMES, DataFolder, MessageSource, decoded_messages
from spendlens.streaming import messages as msg
from spendlens.streaming import totals as running
from spendlens.streaming import visits
from spendlens.streaming.changelog import (
    EVERY_SECOND,
    FILES_PER_BATCH,
    RECORDS_PER_BATCH,
    current_view,
    read_if_written,
    run_to_end,
)

SPOT_CHECK_UID = "77371"


def _tables(spark: SparkSession, data_dir: str | DataFolder) -> DataFolder:
    """A path means one ``<name>.parquet`` file per table; pass a DataFolder for other layouts."""
    if isinstance(data_dir, DataFolder):
        return data_dir
    return DataFolder(spark, data_dir)


def _stored(spark: SparkSession, job: str, df: DataFrame, line: Column | None = None) -> DataFrame:
    """Write the result under a new run folder (and its text lines), return it read back."""
    out = run_folder(spark, job)
    result = write_and_reload(df, f"{out}/result")
    if line is not None:
        write_lines(result, f"{out}/lines", line)
    return result


def preview(df: DataFrame, order_by: str, n: int = 20) -> None:
    """Print the first ``n`` rows in ``order_by`` order (a top-n, not a full sort)."""
    df.orderBy(order_by).show(n)


# Spending against borrowing ---------------------------------------------------------


def spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total purchase value per uid, as recorded."""
    return lending.spend_totals(_tables(spark, data_dir).purchases())


def spend_totals_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total purchase value per uid with blank uids as '00' and blank prices as 0."""
    return lending.spend_totals_filled(_tables(spark, data_dir).purchases())


def loan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount borrowed per uid."""
    return lending.loan_totals(_tables(spark, data_dir).loans())


def loan_amount_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan rows per uid that carry any amount text."""
    return lending.loan_amount_counts(_tables(spark, data_dir).loans())


def big_borrowers(spark: SparkSession, data_dir: str, min_loan=lending.MIN_LOAN) -> DataFrame:
    """Users who borrowed more than 200 in total."""
    return lending.big_borrowers(_tables(spark, data_dir).loans(), min_loan)


def borrower_summary(spark: SparkSession, data_dir: str, min_loan=lending.MIN_LOAN) -> DataFrame:
    """Both totals of each borrower over 200 who bought anything; previews 20 rows by uid."""
    t = _tables(spark, data_dir)
    result = _stored(spark, "borrower_summary", lending.borrower_summary(t.loans(), t.purchases(), min_loan))
    preview(result, "uid")
    return result


def spend_exceeds_loan(spark: SparkSession, data_dir: str, min_loan=lending.MIN_LOAN) -> DataFrame:
    """Borrowers over 200 who spent more than they borrowed; one text line per user."""
    t = _tables(spark, data_dir)
    return _stored(
        spark,
        "spend_exceeds_loan",
        lending.spend_exceeds_loan(t.loans(), t.purchases(), min_loan),
        format_line("%s---%s---%s", "uid", "spend_total", "loan_total"),
    )


def loan_exceeds_spend(spark: SparkSession, data_dir: str, min_loan=lending.MIN_LOAN) -> DataFrame:
    """Borrowers over 200 whose loans exceed their spending; one text line per uid."""
    t = _tables(spark, data_dir)
    return _stored(
        spark,
        "loan_exceeds_spend",
        lending.loan_exceeds_spend(t.loans(), t.purchases(), min_loan),
        format_line("%s", "uid"),
    )


def loan_exceeds_spend_filled(spark: SparkSession, data_dir: str, min_loan=lending.MIN_LOAN) -> DataFrame:
    """As loan_exceeds_spend, with blank prices counted as 0."""
    t = _tables(spark, data_dir)
    return lending.loan_exceeds_spend_filled(t.loans(), t.purchases(), min_loan)


def borrower_balance_segments(spark: SparkSession, data_dir: str, min_loan=lending.MIN_LOAN) -> DataFrame:
    """Borrowers over 200 who bought anything, labelled by spend against loans."""
    t = _tables(spark, data_dir)
    return lending.borrower_balance_segments(t.loans(), t.purchases(), min_loan)


def spend_loan_threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds=lending.DEFAULT_THRESHOLDS
) -> DataFrame:
    """Borrower counts above thresholds 0, 100, 200, 500 and 1000."""
    t = _tables(spark, data_dir)
    return lending.spend_loan_threshold_sweep(t.loans(), t.purchases(), thresholds)


def spend_minus_loan_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending, borrowing and their gap for everyone who bought or borrowed."""
    t = _tables(spark, data_dir)
    return lending.spend_minus_loan_all_users(t.purchases(), t.loans())


def user_loan_rows(spark: SparkSession, data_dir: str, uid: str = SPOT_CHECK_UID) -> DataFrame:
    """Number of loan rows of one uid (a spot check)."""
    return lending.user_loan_rows(_tables(spark, data_dir).loans(), uid)


def loan_rows_for_user(spark: SparkSession, data_dir: str, uid: str = SPOT_CHECK_UID) -> DataFrame:
    """All loan rows of one uid, unchanged."""
    return lending.loan_rows_for_user(_tables(spark, data_dir).loans(), uid)


# User segments and pairings ---------------------------------------------------------


def never_discounted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered users with no discounted purchase line."""
    t = _tables(spark, data_dir)
    return segments.never_discounted_users(t.profiles(), t.purchases())


def never_borrowed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered users with no loan of non-zero amount."""
    t = _tables(spark, data_dir)
    return segments.never_borrowed_users(t.profiles(), t.loans())


def full_price_non_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered users who never bought at a discount and never borrowed."""
    t = _tables(spark, data_dir)
    return segments.full_price_non_borrowers(t.profiles(), t.purchases(), t.loans())


def full_price_buyers_non_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """As full_price_non_borrowers, for users who bought at least once."""
    t = _tables(spark, data_dir)
    return segments.full_price_buyers_non_borrowers(t.profiles(), t.purchases(), t.loans())


def dormant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered users with no purchase, loan or click."""
    t = _tables(spark, data_dir)
    return segments.dormant_users(t.profiles(), t.purchases(), t.loans(), t.click_lines())


def user_purchase_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase line of a registered user with its discount."""
    t = _tables(spark, data_dir)
    return segments.user_purchase_rows(t.profiles(), t.purchases())


def purchase_loan_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase line of a registered user paired with every loan of that user."""
    t = _tables(spark, data_dir)
    return segments.purchase_loan_pairs(t.profiles(), t.purchases(), t.loans())


def zero_sum_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase-loan pairs whose discount plus amount is 0; one text line per pair."""
    t = _tables(spark, data_dir)
    return _stored(
        spark,
        "zero_sum_matches",
        segments.zero_sum_matches(t.profiles(), t.purchases(), t.loans()),
        format_line("%s-------%s", "uid", "total"),
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase and loan rows per unregistered uid."""
    t = _tables(spark, data_dir)
    return segments.orphan_records(t.profiles(), t.purchases(), t.loans())


# Activity summaries -----------------------------------------------------------------


def user_finance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per registered user."""
    t = _tables(spark, data_dir)
    return activity.user_finance_profile(t.profiles(), t.purchases(), t.loans(), t.click_lines())


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase and loan times per registered user."""
    t = _tables(spark, data_dir)
    return activity.user_activity_span(t.profiles(), t.purchases(), t.loans())


def credit_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowing against the credit limit per registered user."""
    t = _tables(spark, data_dir)
    return activity.credit_utilisation(t.profiles(), t.loans())


def monthly_credit_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowing per registered user and month against the credit limit."""
    t = _tables(spark, data_dir)
    return activity.monthly_credit_utilisation(t.profiles(), t.loans())


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, buyers, borrowers and totals per account-opening month."""
    t = _tables(spark, data_dir)
    return activity.cohort_activity(t.profiles(), t.purchases(), t.loans())


def first_purchase_to_loan_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from first purchase to first loan per registered user."""
    t = _tables(spark, data_dir)
    return activity.first_purchase_to_loan_days(t.profiles(), t.purchases(), t.loans())


def monthly_user_spend_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending and borrowing per user and month."""
    t = _tables(spark, data_dir)
    return activity.monthly_user_spend_loans(t.purchases(), t.loans())


def daily_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase, loan and click volumes per day."""
    t = _tables(spark, data_dir)
    return activity.daily_activity_totals(t.purchases(), t.loans(), t.click_lines())


def discount_share_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each buyer's lines that were discounted."""
    return activity.discount_share_by_user(_tables(spark, data_dir).purchases())


def plan_length_loan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, amount and borrowers per instalment plan length."""
    return activity.plan_length_loan_totals(_tables(spark, data_dir).loans())


def category_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, spend, discounted lines and buyers per product category."""
    return activity.category_spend_totals(_tables(spark, data_dir).purchases())


def category_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and buyers returning in another month, per product category."""
    return activity.category_repeat_buyers(_tables(spark, data_dir).purchases())


def spend_breakdown_cube(spark: SparkSession, data_dir: str, min_buyers: int = breakdowns.MIN_BUYERS) -> DataFrame:
    """Spending by every combination of month, category, sex and age group with at least 10 buyers."""
    t = _tables(spark, data_dir)
    return breakdowns.spend_breakdown_cube(t.purchases(), t.profiles(), min_buyers)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and distinct-row counts of every input table."""
    t = _tables(spark, data_dir)
    return activity.table_row_counts({name: t.table(name) for name in TABLE_NAMES})


# The order of events ------------------------------------------------------------------


def user_click_to_purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from first click to first purchase per registered user."""
    t = _tables(spark, data_dir)
    return journeys.user_click_to_purchase_days(t.profiles(), t.click_lines(), t.raw_purchases())


def borrowing_overtakes_spending(spark: SparkSession, data_dir: str, min_loan: float = lending.MIN_LOAN) -> DataFrame:
    """When each user's borrowing first exceeded both 200 and their spending."""
    t = _tables(spark, data_dir)
    return journeys.borrowing_overtakes_spending(t.raw_purchases(), t.raw_loans(), min_loan)


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers scored 1 to 5 on how recently, how often and for how much they bought."""
    return journeys.buyer_rfm_scores(_tables(spark, data_dir).raw_purchases())


def loan_repayment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalments due per borrower and month; writes loans that can't be scheduled to their own table."""
    loans = _tables(spark, data_dir).loans()
    out = run_folder(spark, "loan_repayment_calendar")
    write_table(journeys.unscheduled_loans(loans), f"{out}/unscheduled")
    return write_and_reload(journeys.loan_repayment_calendar(loans), f"{out}/result")


def user_peak_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most each borrower owed at any one time under overlapping instalment plans, and when."""
    return journeys.user_peak_debt(_tables(spark, data_dir).loans())


def time_to_first_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users still without a loan by days since their first purchase."""
    t = _tables(spark, data_dir)
    return journeys.time_to_first_loan(t.profiles(), t.purchases(), t.loans())


def page_purchase_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, buyers and spending per page clicked last before buying."""
    t = _tables(spark, data_dir)
    return journeys.page_purchase_credit(t.click_lines(), t.raw_purchases())


# Loading the exports ----------------------------------------------------------------


def load_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the user export and write it as a table; returns the written table."""
    t = _tables(spark, data_dir)
    out = run_folder(spark, "load_user_profiles")
    write_table(loading.typed_profiles(t.profiles()), f"{out}/user_profiles")
    return spark.read.parquet(f"{out}/user_profiles")


def load_purchase_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the purchase export, quarantine rows with unreadable amounts, write both."""
    t = _tables(spark, data_dir)
    out = run_folder(spark, "load_purchase_records")
    write_table(loading.unreadable_purchase_rows(t.purchases()), f"{out}/quarantine")
    write_table(loading.typed_purchases(t.purchases()), f"{out}/purchase_records")
    return spark.read.parquet(f"{out}/purchase_records")


def load_loan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the loan export, quarantine rows with unreadable amounts, write both."""
    t = _tables(spark, data_dir)
    out = run_folder(spark, "load_loan_records")
    write_table(loading.unreadable_loan_rows(t.loans()), f"{out}/quarantine")
    write_table(loading.typed_loans(t.loans()), f"{out}/loan_records")
    return spark.read.parquet(f"{out}/loan_records")


def quarantine_unreadable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every money field of purchases and loans that holds unreadable text."""
    t = _tables(spark, data_dir)
    return loading.quarantine_unreadable_amounts(t.purchases(), t.loans())


def load_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw click log into a typed table and write it; returns the written table."""
    t = _tables(spark, data_dir)
    return _stored(spark, "load_click_lines", loading.typed_click_lines(t.click_lines()))


# The raw click log ------------------------------------------------------------------


def click_token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the raw click log; one text line per token."""
    t = _tables(spark, data_dir)
    return _stored(
        spark,
        "click_token_frequency",
        clicks.click_token_frequency(t.click_lines()),
        format_line("%s - %s", "token", "n"),
    )


def token_frequency_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the raw click log per field position."""
    return clicks.token_frequency_by_field(_tables(spark, data_dir).click_lines())


def top_click_tokens(spark: SparkSession, data_dir: str, k: int = clicks.TOP_K) -> DataFrame:
    """The 100 most frequent click log tokens."""
    return clicks.top_click_tokens(_tables(spark, data_dir).click_lines(), k)


def click_counts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click log lines per uid."""
    return clicks.click_counts_per_user(_tables(spark, data_dir).click_lines())


def click_counts_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and distinct users per page id."""
    return clicks.click_counts_per_page(_tables(spark, data_dir).click_lines())


# Streaming over appended export files -----------------------------------------------


def _running_table(spark: SparkSession, job: str, state_dir: str | None = None) -> running.RunningTable:
    """Where a running job keeps its change log and checkpoint.

    Jobs take an optional ``state_dir``: run again with the same folder and
    the job resumes from its checkpoint, processing only input that arrived
    since. Without one, each call starts afresh in a new run folder.
    """
    return running.RunningTable(state_dir or run_folder(spark, job))


def _stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """Table ``name`` as a stream of files, in micro-batches of bounded size."""
    return _tables(spark, data_dir).stream(name, schema, FILES_PER_BATCH)


def streaming_token_frequency(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Click log token counts kept current as log files arrive; the view after draining."""
    where = _running_table(spark, "streaming_token_frequency", state_dir)
    lines = _stream(spark, data_dir, "click_lines", running.LINE_SCHEMA)
    running.drain(running.running_token_counts(lines), where, ["token"])
    return running.token_counts_view(spark, where)


def streaming_spend_totals(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Spend totals per uid kept current as purchase files arrive."""
    where = _running_table(spark, "streaming_spend_totals", state_dir)
    purchases = _stream(spark, data_dir, "purchase_records", running.PURCHASE_SCHEMA)
    running.drain(running.running_spend_totals(purchases), where, ["uid"])
    return running.spend_totals_view(spark, where)


def streaming_loan_totals(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Loan totals per uid kept current as loan files arrive."""
    where = _running_table(spark, "streaming_loan_totals", state_dir)
    loans = _stream(spark, data_dir, "loan_records", running.LOAN_SCHEMA)
    running.drain(running.running_loan_totals(loans), where, ["uid"])
    return running.loan_totals_view(spark, where)


def streaming_big_borrowers(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, min_loan=lending.MIN_LOAN
) -> DataFrame:
    """Users whose running loan total is above 200."""
    where = _running_table(spark, "streaming_big_borrowers", state_dir)
    loans = _stream(spark, data_dir, "loan_records", running.LOAN_SCHEMA)
    running.drain(running.running_loan_totals(loans), where, ["uid"])
    return running.big_borrowers_view(spark, where, min_loan)


def _running_balances(
    spark: SparkSession, data_dir: str, job: str, state_dir: str | None = None
) -> running.RunningTable:
    where = _running_table(spark, job, state_dir)
    updates = running.running_balances(
        _stream(spark, data_dir, "purchase_records", running.PURCHASE_SCHEMA),
        _stream(spark, data_dir, "loan_records", running.LOAN_SCHEMA),
    )
    running.drain(updates, where, ["uid"])
    return where


def stream_spend_exceeds_loan(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, min_loan=lending.MIN_LOAN
) -> DataFrame:
    """Borrowers over 200 spending more than they borrow, from purchase and loan streams."""
    where = _running_balances(spark, data_dir, "stream_spend_exceeds_loan", state_dir)
    return running.spend_exceeds_loan_view(spark, where, min_loan)


def stream_loan_exceeds_spend(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, min_loan=lending.MIN_LOAN
) -> DataFrame:
    """Borrowers over 200 borrowing more than they spend, from purchase and loan streams."""
    where = _running_balances(spark, data_dir, "stream_loan_exceeds_spend", state_dir)
    return running.loan_exceeds_spend_view(spark, where, min_loan)


# Click messages -----------------------------------------------------------------------


def publish_click_messages(
    spark: SparkSession,
    data_dir: str,
    topic: str = "test",
    sink: MessageSink | None = None,
    log_lines: bool = False,
) -> DataFrame:
    """Publish one keyed message per click log line; returns the messages sent.

    Without a sink the topic is a folder of record files under this run's
    folder, and the returned rows are read back from it. With a Kafka sink
    the returned DataFrame is the (deterministic) message plan itself.
    ``log_lines`` also writes one ``key:K------value:V`` line per message.
    """
    out = run_folder(spark, "publish_click_messages")
    messages = msg.click_messages(_tables(spark, data_dir).click_lines())
    if log_lines:
        write_lines(messages, f"{out}/lines", msg.sent_message_line())
    if sink is not None:
        sink.publish(messages, topic)
        return messages
    files = MessageSink.files(f"{out}/topics")
    files.publish(messages, topic)
    return decoded_messages(MessageSource.files(files.topic_path(topic)).read(spark)).select("key", "value")


def consume_click_messages(
    spark: SparkSession,
    data_dir: str,
    topic: str = msg.CLICK_TOPIC,
    source: MessageSource | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Consume the click topic from its earliest record into a table and printed lines.

    With the same ``state_dir`` a later call resumes after the last consumed record.
    """
    records = _message_stream(spark, source or _tables(spark, data_dir).message_source())
    out = state_dir or run_folder(spark, "consume_click_messages")
    run_to_end(msg.start_consumer(records, topic, out, f"{out}/checkpoint"))
    return _read_batches(spark, f"{out}/records", "topic string, key string, value string")


def start_click_consumer(
    spark: SparkSession,
    out: str,
    topic: str = msg.CLICK_TOPIC,
    source: MessageSource | None = None,
    data_dir: str | None = None,
    trigger: dict | None = None,
):
    """Keep consuming the click topic, a micro-batch about once a second; returns the query.

    Decoded records go to ``out/records`` and their printed lines to
    ``out/lines``; progress is kept in ``out/checkpoint``, so starting again
    with the same ``out`` resumes where the last run stopped.
    """
    if source is None and data_dir is None:
        raise ValueError("give a message source or a data folder holding click_messages")
    src = source or _tables(spark, data_dir).message_source()
    return msg.start_consumer(
        _message_stream(spark, src), topic, out, f"{out}/checkpoint", trigger or EVERY_SECOND
    )


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    found = read_if_written(spark, path)
    return spark.createDataFrame([], schema) if found is None else found.drop("batch_id")


def click_round_trip(spark: SparkSession, data_dir: str, topic: str = "test") -> DataFrame:
    """Publish the click log as messages, then consume the topic as a stream until drained."""
    t = _tables(spark, data_dir)
    out = run_folder(spark, "click_round_trip")
    sink = MessageSink.files(f"{out}/topics")
    sink.publish(msg.click_messages(t.click_lines()), topic)
    records = _message_stream(spark, MessageSource.files(sink.topic_path(topic)))
    run_to_end(msg.start_archive(records, f"{out}/consumed", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/consumed").select("topic", "key", "value")


def archive_click_messages(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, source: MessageSource | None = None
) -> DataFrame:
    """Copy the click message stream into a table holding each record exactly once.

    With the same ``state_dir`` a later call appends only records that arrived since.
    """
    records = _message_stream(spark, source or _tables(spark, data_dir).message_source())
    out = state_dir or run_folder(spark, "archive_click_messages")
    run_to_end(msg.start_archive(records, f"{out}/archive", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/archive")


def _message_stream(spark: SparkSession, source: MessageSource) -> DataFrame:
    """Records from the earliest one, in micro-batches of bounded size."""
    limit = RECORDS_PER_BATCH if source.kind == "kafka" else FILES_PER_BATCH
    return source.read_stream(spark, max_per_batch=limit)


def _message_view(
    spark: SparkSession, data_dir: str, job: str, updates_of, keys: list[str], schema: str,
    state_dir: str | None, source: MessageSource | None,
) -> DataFrame:
    """Keep a running aggregate of the messages of ``source`` (default: the stored ones) and view it."""
    records = _message_stream(spark, source or _tables(spark, data_dir).message_source())
    where = _running_table(spark, job, state_dir)
    running.drain(updates_of(records), where, keys)
    return current_view(spark, where.table, keys, schema)


def message_key_counts(
    spark: SparkSession,
    data_dir: str,
    topic: str = msg.CLICK_TOPIC,
    state_dir: str | None = None,
    source: MessageSource | None = None,
) -> DataFrame:
    """Records, first and last broker time per message key, kept current."""
    updates = lambda r: msg.running_key_counts(r, topic)
    schema = "key string, records bigint, first_seen timestamp, last_seen timestamp"
    view = _message_view(spark, data_dir, "message_key_counts", updates, ["key"], schema, state_dir, source)
    return view.select("key", "records", "first_seen", "last_seen")


def hourly_message_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, source: MessageSource | None = None
) -> DataFrame:
    """Records and distinct keys per topic and broker hour, kept current."""
    keys, schema = ["topic", "hour", "raw_key"], "topic string, hour timestamp, raw_key binary, records bigint"
    updates = msg.running_hourly_key_counts
    return msg.hourly_view(_message_view(spark, data_dir, "hourly_message_counts", updates, keys, schema, state_dir, source))


def message_token_frequency(
    spark: SparkSession,
    data_dir: str,
    topic: str = msg.CLICK_TOPIC,
    state_dir: str | None = None,
    source: MessageSource | None = None,
) -> DataFrame:
    """Token counts of the click message feed, kept current."""
    updates, schema = lambda r: msg.running_message_tokens(r, topic), "token string, n bigint"
    view = _message_view(spark, data_dir, "message_token_frequency", updates, ["token"], schema, state_dir, source)
    return view.select("token", "n")


def streaming_click_counts_per_user(
    spark: SparkSession,
    data_dir: str,
    topic: str = msg.CLICK_TOPIC,
    state_dir: str | None = None,
    source: MessageSource | None = None,
) -> DataFrame:
    """Clicks per message key (tombstones ignored), kept current."""
    updates, schema = lambda r: msg.running_clicks_per_key(r, topic), "key string, clicks bigint"
    view = _message_view(spark, data_dir, "streaming_click_counts_per_user", updates, ["key"], schema, state_dir, source)
    return view.select("key", "clicks")


def stream_click_visits(
    spark: SparkSession,
    data_dir: str,
    pause_minutes: int = journeys.PAUSE_MINUTES,
    source: MessageSource | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Visits per user from the stream of click messages, late and repeated ones included.

    Each micro-batch adds parts of visits, which are joined when read, so neither arrival order nor
    batch boundaries matter. With the same ``state_dir`` a later call resumes after the last message read.
    """
    records = _message_stream(spark, source or _tables(spark, data_dir).message_source())
    # Parts only join under the pause that they were made with.
    out = f"{state_dir or run_folder(spark, 'stream_click_visits')}/pause-{pause_minutes}"
    run_to_end(visits.start_visit_parts(records, f"{out}/parts", f"{out}/checkpoint", pause_minutes))
    return journeys.visit_summary(visits.visit_parts(spark, f"{out}/parts", pause_minutes))


def stream_click_purchase_matches(
    spark: SparkSession,
    data_dir: str,
    window_hours: int = visits.WINDOW_HOURS,
    source: MessageSource | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Purchases matched with the pages clicked in the 24 hours before, from click and purchase streams.

    With the same ``state_dir`` a later call adds only the matches that new rows of either stream complete.
    """
    t = _tables(spark, data_dir)
    records = _message_stream(spark, source or t.message_source())
    purchases = t.stream("purchase_records", running.PURCHASE_SCHEMA, FILES_PER_BATCH)
    # Progress is kept by user and period, so other periods need a folder of their own.
    out = f"{state_dir or run_folder(spark, 'stream_click_purchase_matches')}/hours-{window_hours}-days-{visits.period_days(window_hours)}"
    matches = visits.click_purchase_matches(records, purchases, window_hours)
    run_to_end(visits.start_matches(matches, f"{out}/matches", f"{out}/checkpoint"))
    schema = "uid string, buy_time timestamp_ntz, price decimal(18,6), click_time timestamp_ntz, page string"
    return _read_batches(spark, f"{out}/matches", schema)


def message_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and day: how late click messages reach the broker."""
    return deliveries.message_delivery_lag(_tables(spark, data_dir).click_messages())


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message key: records, distinct values and redeliveries."""
    return deliveries.redelivered_messages(_tables(spark, data_dir).click_messages())


def link_unregistered_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregistered uids of purchases and loans, linked to the user they most likely misspell."""
    t = _tables(spark, data_dir)
    return identities.link_unregistered_uids(t.profiles(), t.purchases(), t.loans())


def categories_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of product categories that many of the same buyers buy."""
    return baskets.categories_bought_together(_tables(spark, data_dir).purchases())


def page_removal_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases shared out among all pages on the way to them, by how many would be lost without each page."""
    t = _tables(spark, data_dir)
    return page_paths.page_removal_credit(t.click_lines(), t.purchases())


# Approximate answers ------------------------------------------------------------------


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct uids of each activity table (HyperLogLog, 1% error).

    Rows count as stored, stray header rows included.
    """
    t = _tables(spark, data_dir)
    return approx.approx_distinct_users(
        t.raw_purchases(), t.raw_loans(), t.click_lines(), t.click_messages()
    )


def approx_heavy_click_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """uids writing at least 1% of click lines, found with bounded memory."""
    return approx.approx_heavy_click_users(_tables(spark, data_dir).click_lines())


def approx_top_click_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens making up at least 0.1% of click log pieces, found with bounded memory."""
    return approx.approx_top_click_tokens(_tables(spark, data_dir).click_lines())


def approx_spend_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-user spending."""
    return approx.approx_spend_total_quantiles(_tables(spark, data_dir).purchases())


def period_price_quantiles(
    spark: SparkSession, data_dir: str, days: int = summaries.PERIOD_DAYS, probabilities: tuple[float, ...] = approx.QUANTILES
) -> DataFrame:
    """Median and upper percentiles of purchase prices over 30 days up to each day, from stored daily summaries."""
    daily = summaries.daily_price_summaries(_tables(spark, data_dir).purchases())
    daily = write_and_reload(daily, f"{run_folder(spark, 'period_price_quantiles')}/summaries")
    return summaries.period_price_quantiles(daily, days, probabilities)


# Forecast -----------------------------------------------------------------------------


def next_month_loan_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted scaled November borrowing of every unlabelled registered user.

    The per-user features are written once and read back, so model training
    iterates over a stored table instead of re-aggregating the raw history.
    """
    t = _tables(spark, data_dir)
    out = run_folder(spark, "next_month_loan_forecast")
    features = write_and_reload(
        forecast.user_features(t.profiles(), t.purchases(), t.loans(), t.click_lines()),
        f"{out}/features",
    )
    result = forecast.next_month_loan_forecast(features, t.labels())
    return write_and_reload(result, f"{out}/predictions")
