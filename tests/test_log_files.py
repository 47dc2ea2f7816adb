"""The dated training logs and fold models as files."""

from threading import Barrier

from cellcast.sinks.files import LOG_COLUMNS, read_log_csv, save_fold_models, write_log_csv

SCHEMA = "learning_date string, thing_nm string, target string, model string, data_set string, foldNumber int, r2_score double"


def _log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_log_is_one_sorted_file_and_is_replaced(spark, tmp_path):
    rows = [("20260101", "B", "beta", "lm", "train set", 0, 0.5), ("20260101", "B", "beta", "lm", "test set", 1, 0.25),
            ("20260101", "A", "beta", "rf", "test set", 0, 0.75)]
    write_log_csv(_log(spark, rows[:1]), str(tmp_path), "20260101")
    write_log_csv(_log(spark, rows), str(tmp_path), "20260101")
    path = tmp_path / "logs/beta_log_20260101.csv"
    assert path.is_file()
    assert path.read_text().splitlines() == [
        ",".join(LOG_COLUMNS), "20260101,A,rf,test set,0,0.75", "20260101,B,lm,test set,1,0.25", "20260101,B,lm,train set,0,0.5"]
    assert (tmp_path / "logs/alpha_log_20260101.csv").read_text().splitlines() == [",".join(LOG_COLUMNS)]
    assert sorted(p.name for p in (tmp_path / "logs").iterdir() if not p.name.startswith(".")) == [
        "alpha_log_20260101.csv", "beta_log_20260101.csv"]
    assert read_log_csv(spark, str(tmp_path), "20260101").count() == 3


def test_models_are_saved_several_at_a_time_and_listed_in_order(spark, tmp_path):
    class Model:
        together = Barrier(2, timeout=20)

        def save(self, spark, path):
            self.together.wait()

    manifest = save_fold_models(spark, str(tmp_path), "20260101", [("A", "beta", "lm", fold, Model()) for fold in (1, 0)])
    assert [(r["fold"], r["run_date"]) for r in manifest.collect()] == [(1, "20260101"), (0, "20260101")]
