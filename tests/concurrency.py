"""Run the cases of a slow test concurrently, since each mostly waits on small Spark jobs."""

from collections.abc import Callable, Sequence
from functools import partial

from peerlake import Warehouse
from peerlake.runtime.concurrent import run_concurrently


def parametrize_concurrently(param_name: str, cases: Sequence) -> Callable:
    """Like ``parametrize``, but concurrent. Each case gets its own ``warehouse`` and ``tmp_path``.

    The test may also use the ``spark`` and ``school`` fixtures.
    """

    def decorator(test_func: Callable) -> Callable:
        arg_names = test_func.__code__.co_varnames[: test_func.__code__.co_argcount]

        def run_all_cases(spark, school, tmp_path_factory) -> None:
            def run_case(case, case_dir) -> None:
                warehouse = Warehouse(spark, str(case_dir / "warehouse"))
                fixtures = dict(
                    spark=spark, school=school, warehouse=warehouse, tmp_path=case_dir
                )
                test_func(
                    **{arg: (fixtures | {param_name: case})[arg] for arg in arg_names}
                )

            tasks = [
                partial(run_case, case, tmp_path_factory.mktemp(param_name))
                for case in cases
            ]
            run_concurrently(spark, tasks)

        return run_all_cases

    return decorator
