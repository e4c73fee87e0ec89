"""The command line trains, reports and scores end to end (few trees, smallest data)."""

import os
import subprocess
import sys
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]


def run_cli(*args: str) -> subprocess.CompletedProcess:
    env = {**os.environ, "PYTHONPATH": str(REPO)}
    return subprocess.run([sys.executable, "-m", "cohortlift.cli", *args], env=env, cwd=REPO,
                          capture_output=True, text=True, timeout=900)


def test_train_report_then_score(sf0001, tmp_path):
    out = tmp_path / "run"
    done = run_cli("train-and-report", "--labelled", f"{sf0001}/cohort_train.parquet",
                   "--to-score", f"{sf0001}/cohort_score.parquet", "--out", str(out), "--trees", "5")
    assert done.returncode == 0, done.stderr[-2000:]
    for name in ["model/pipeline", "model/roles", "all_predicted_users", "top_10pct_users",
                 *[f"reports/{r}" for r in ("Model_Metrics", "Feature_Importance", "Percentile_Distribution",
                                            "Test_Score_Buckets", "Predict_Score_Buckets",
                                            "Feature_Level_Buckets")]]:
        assert (out / name).exists(), name
    ranked = tmp_path / "ranked"
    done = run_cli("score", "--model", str(out / "model"), "--cohort", f"{sf0001}/cohort_score.parquet",
                   "--out", str(ranked))
    assert done.returncode == 0, done.stderr[-2000:]
    lines = [line for p in sorted(ranked.glob("part-*.csv")) for line in p.read_text().splitlines()]
    header = [line for line in lines if line.startswith("user_id")]
    assert header and header[0] == "user_id,cohort_recharge_date,propensity_score,score_decile"
    assert len(lines) - len(header) == len({tuple(line.split(",")[:2]) for line in lines} - {tuple(header[0].split(",")[:2])})


def test_feeds_to_model_to_ranking(sf0001, tmp_path):
    done = run_cli("build-cohort", "--data", sf0001, "--out", str(tmp_path / "training"))
    assert done.returncode == 0, done.stderr[-2000:]
    done = run_cli("train-and-report", "--labelled", str(tmp_path / "training/accepted"), "--to-score",
                   f"{sf0001}/cohort_score.parquet", "--out", str(tmp_path / "run"), "--trees", "2")
    assert done.returncode == 0, done.stderr[-2000:]
    assert (tmp_path / "run/top_10pct_users").exists()


def test_csv_with_other_column_names(tmp_path):
    rows = [f"{i % 5},u{i},{int(i % 3 > 0)},2026-01-{5 + i % 7:02d},{'NA' if i % 11 == 0 else 'abc'[i % 3]}" for i in range(200)]
    (tmp_path / "train.csv").write_text("\n".join(["visits,member,bought,day,shop", *rows]))
    (tmp_path / "new.csv").write_text("\n".join(["shop,day,member,visits", *(f"a,2026-02-01,n{i},{i % 5}" for i in range(30))]))
    names = ["--format", "csv", "--user-column", "member", "--date-column", "day", "--label-column", "bought"]
    done = run_cli("train-and-report", "--labelled", str(tmp_path / "train.csv"), "--to-score", str(tmp_path / "new.csv"),
                   "--out", str(tmp_path / "run"), "--trees", "2", *names)
    assert done.returncode == 0, done.stderr[-2000:]
    done = run_cli("score", "--model", str(tmp_path / "run/model"), "--cohort", str(tmp_path / "new.csv"), "--out", str(tmp_path / "ranked"), *names)
    assert done.returncode == 0, done.stderr[-2000:]
    lines = [line for p in sorted((tmp_path / "ranked").glob("part-*.csv")) for line in p.read_text().splitlines()]
    assert lines[0] == "member,day,propensity_score,score_decile"
    assert len([x for x in lines if x.startswith("n")]) == 30
