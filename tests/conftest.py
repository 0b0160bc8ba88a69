from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.messy_shop import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    data_dir,
    create_local_session,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(str(tmp_path_factory.mktemp("shared")))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def shops(tmp_path_factory, messy_dir):
    """Return the dataset directories: realistic, messy (small, mostly edge cases) and empty."""
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return {"realistic": data_dir("sf0.01"), "messy": messy_dir, "empty": empty_dir}


@pytest.fixture(params=["realistic", "messy", "empty"])
def any_dir(request, shops):
    return shops[request.param]


@pytest.fixture(scope="session")
def check_everywhere(spark, shops):
    """Compare a query with its reference SQL on every dataset.

    The checks run concurrently because each one leaves most cores idle.
    """

    def check(query, reference_sql):
        def check_dataset(dataset):
            try:
                assert_matches_sql(
                    query(spark, shops[dataset]), reference_sql, shops[dataset]
                )
            except Exception as error:
                error.add_note(f"on the {dataset} tables")
                raise

        list(pool.map(check_dataset, shops))

    with ThreadPoolExecutor(len(shops)) as pool:
        yield check
