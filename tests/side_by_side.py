"""Run a module's test cases concurrently, since one Spark job on small data leaves most cores idle."""

import threading
from concurrent.futures import ThreadPoolExecutor


def start_cases(request, spark, case_fn):
    """Yield a dict mapping each selected test using the fixture to a ``case_fn(session, **params)`` future."""
    thread_local = threading.local()

    def init_session():
        thread_local.spark = spark.newSession()

    def run_case(item):
        return case_fn(thread_local.spark, **item.callspec.params)

    pool = ThreadPoolExecutor(4, initializer=init_session)
    yield {
        item: pool.submit(run_case, item)
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
    pool.shutdown(cancel_futures=True)
