from vigil.operators.quality import Check, quality_report, with_thresholds


def test_each_check_has_its_own_limits(spark):
    rows = spark.createDataFrame([("a", None), ("a", "x"), (None, None), ("b", None)], "k string, v string")
    report = quality_report({"t": rows}, [Check("not_null", "t", "k"), Check("not_null", "t", "v"), Check("unique", "t", "k")])
    limits = {"not_null_t_k": ("failures > 0", "failures > 0.25 * n_rows"), "not_null_t_v": ("failures > 5", "failures > 0.5 * n_rows")}
    got = {r.test_name: (r.failures, r.should_warn, r.should_error, r.status) for r in with_thresholds(report, 4, limits).collect()}
    assert got == {"not_null_t_k": (1, True, False, "warn"), "not_null_t_v": (3, False, True, "error"),
                   "unique_t_k": (1, False, False, "pass")}
