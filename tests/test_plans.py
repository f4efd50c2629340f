"""Properties of the physical plans the jobs rely on."""

import pytest

from roomflow.functions.markup import element_pattern
from roomflow.plans import audit, planning, publishing


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _operators_parsing(plan):
    pattern = element_pattern("div", "cassetteitem")
    nodes = [line for line in plan.split("\n") if pattern[:60] in line]
    return len(nodes)


def test_publishing_parses_once_and_shuffles_parsed_pages_once(spark, data_dir):
    df = publishing.published_listings(publishing.Inputs(spark, f"{data_dir}/sf0.001"))
    plan = _plan(df)
    assert _operators_parsing(plan) == 1
    hash_exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len(hash_exchanges) == 1
    assert "crawl_date" in hash_exchanges[0] and "listing_page" in hash_exchanges[0]


def _exchange_inputs(df):
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    sections = text.split("\n\n")
    return [s for s in sections if "Exchange" in s.split("\n")[0] and "Input" in s]


@pytest.mark.parametrize("job", [audit.attempt_log, audit.page_outcomes, planning.crawl_progress],
                         ids=lambda j: j.__name__)
def test_audits_never_shuffle_page_bodies(spark, data_dir, job):
    exchanges = _exchange_inputs(job(spark, f"{data_dir}/sf0.1"))
    assert exchanges
    for section in exchanges:
        if "hashpartitioning" in section:
            assert "html" not in section
