"""Model-fitting jobs: deterministic Adam runs, seeded initial factors, trained models.

`adam_step_dot` and `full_batch_adam_dot` start from the saved factors and
take full-batch Adam steps, so their outputs are checkable. `init_factors`
draws seeded He-normal starting vectors.
"""

from __future__ import annotations

import logging
import math
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flickfactor.operators import adam, dsgd, encoding, init, ratings as rt, sampling
from flickfactor.operators.recommend import NumpyScorer, recommend_top_n
from flickfactor.operators.scoring import score_pairs
from flickfactor.plans.profile import load_current_ratings
from flickfactor.plans.saved_model import SavedModel
from flickfactor.plans.workspace import checkpointed, run_folder
from flickfactor.sources import read_table

FACTORS = 50
L2 = 1e-6


def _adam_dot(spark: SparkSession, data_dir: str, steps: int, with_loss: bool = True):
    r = load_current_ratings(spark, data_dir)
    state, start, end = adam.adam_dot(
        spark, r, read_table(spark, data_dir, "user_vectors"), read_table(spark, data_dir, "movie_vectors"),
        run_folder(spark, "adam_dot"), steps=steps, lr=0.001, l2=L2, k=FACTORS, with_loss=with_loss)
    return state.select("side", "id", F.col("w").alias("factors")), start, end


def adam_step_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both factor tables after one full-batch Adam step from the saved factors."""
    out, _, _ = _adam_dot(spark, data_dir, 1, with_loss=False)
    return out


def full_batch_adam_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both factor tables after five full-batch Adam steps, with the loss before and after."""
    out, start, end = _adam_dot(spark, data_dir, 5)
    return out.select("side", "id", "factors", F.lit(start).alias("loss_start"), F.lit(end).alias("loss_end"))


def init_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded He-normal starting vectors for every user and movie of the current ratings."""
    r = checkpointed(load_current_ratings(spark, data_dir).select("user_id", "item_id"))
    users = r.select("user_id").distinct()
    items = r.select("item_id").distinct()
    n_users, n_items = users.count(), items.count()
    return (init.he_normal_factors(users, "user_id", "user", n_users, FACTORS)
            .select(F.lit("user").alias("side"), "id", "factors")
            .unionByName(init.he_normal_factors(items, "item_id", "item", n_items, FACTORS)
                         .select(F.lit("item").alias("side"), "id", "factors")))


LOG = logging.getLogger("flickfactor.training")
SEED = 42
# Learning rates per model. The common Adam rate of 0.001 assumes one long
# sequence of batches; strata run in parallel and average the dense layers,
# so fewer sequential steps reach each weight and a larger rate is used.
NEURAL_LR = 0.005
BIASED_LR = 0.005
BIASED_EPOCHS = 5
ALS_RANK, ALS_REG, ALS_ITERS = 50, 0.1, 10
RATINGS_PER_ALS_BLOCK = 1_000_000
# Models of one comparison that are fitted side by side. A sub-epoch has few large
# tasks, so the cores that one fit leaves idle are taken by the others.
FITS_AT_ONCE = 3


@dataclass
class ExplicitData:
    """Current ratings coded and split, as written to the run folder."""

    ratings: DataFrame       # R
    split: DataFrame         # user_id, item_id, user_code, item_code, rating, y, split
    n_users: int
    n_items: int
    lo: float
    hi: float
    out_dir: str

    @property
    def train(self) -> DataFrame:
        return self.split.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("split") == "test")


def prepare_explicit(spark: SparkSession, data_dir: str, out_dir: str) -> ExplicitData:
    """Write R, both id dictionaries and the seeded 90/10 split; report the profile."""
    r_path = os.path.join(out_dir, "ratings_current")
    load_current_ratings(spark, data_dir).select("user_id", "item_id", "rating").write.mode("overwrite").parquet(r_path)
    r = spark.read.parquet(r_path)
    prof = rt.rating_profile(r).first()
    low, high = float(prof["min_rating"] or 0), float(prof["max_rating"] or 0)
    LOG.info("profile: %d users, %d items, ratings %.1f to %.1f", prof["n_users"], prof["n_items"], low, high)
    print(f"users={prof['n_users']} items={prof['n_items']} min_rating={low} max_rating={high}")
    users = encoding.dense_codes(r, "user_id", "user_code")
    items = encoding.dense_codes(r, "item_id", "item_code")
    users.write.mode("overwrite").parquet(os.path.join(out_dir, "user_codes"))
    items.write.mode("overwrite").parquet(os.path.join(out_dir, "item_codes"))
    users = spark.read.parquet(os.path.join(out_dir, "user_codes"))
    items = spark.read.parquet(os.path.join(out_dir, "item_codes"))
    # Membership depends on the ids alone, so the split comes first and the code joins run once.
    split = (sampling.holdout_split(r, ["user_id", "item_id"], 0.1, SEED)
             .join(users, "user_id").join(items, "item_id")
             .select("user_id", "item_id", "user_code", "item_code", "rating", F.col("rating").alias("y"), "split"))
    split_path = os.path.join(out_dir, "split")
    split.write.mode("overwrite").partitionBy("split").parquet(split_path)
    split = spark.read.schema(split.schema).parquet(split_path)
    return ExplicitData(r, split, prof["n_users"], prof["n_items"], low, high, out_dir)


def rating_examples_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded current ratings with a single-precision target and the exact seeded split."""
    data = prepare_explicit(spark, data_dir, run_folder(spark, "rating_examples_split"))
    sizes = sampling.split_sizes(data.split).collect()
    print("split sizes: " + ", ".join(f"{r['split']}={r['n']}" for r in sizes))
    return data.split.select("user_id", "item_id", "user_code", "item_code",
                             F.col("rating").cast("float").alias("rating"), "split")


def fit_als(train: DataFrame, rank: int = ALS_RANK, reg: float = ALS_REG, iters: int = ALS_ITERS):
    """MLlib ALS on dense codes (ALS needs 32-bit ids, hence the codes).

    The number of blocks per side grows with the ratings, so a block fits a task.
    """
    blocks = max(10, math.ceil(train.count() / RATINGS_PER_ALS_BLOCK))
    als = ALS(rank=rank, maxIter=iters, regParam=reg, userCol="user_code", itemCol="item_code", ratingCol="rating",
              numUserBlocks=blocks, numItemBlocks=blocks, seed=SEED, coldStartStrategy="nan", checkpointInterval=5)
    return als.fit(train.select(F.col("user_code").cast("int").alias("user_code"),
                                F.col("item_code").cast("int").alias("item_code"), "rating"))


def als_predict(model, rows: DataFrame) -> DataFrame:
    users = model.userFactors.select(F.col("id").cast("long").alias("user_code"), F.col("features").alias("p"))
    items = model.itemFactors.select(F.col("id").cast("long").alias("item_code"), F.col("features").alias("q"))
    from flickfactor.functions.vectors import dot
    joined = rows.join(users, "user_code", "left").join(items, "item_code", "left")
    pred = dot(F.col("p").cast("array<double>"), F.col("q").cast("array<double>"), model.rank)
    return joined.withColumn("prediction", pred).drop("p", "q")


def _write_als_factors(model, data: ExplicitData) -> None:
    spark = data.ratings.sparkSession
    ucodes = spark.read.parquet(os.path.join(data.out_dir, "user_codes"))
    icodes = spark.read.parquet(os.path.join(data.out_dir, "item_codes"))
    (model.userFactors.select(F.col("id").cast("long").alias("user_code"), F.col("features").alias("factors"))
     .join(ucodes, "user_code").select("user_id", "factors")
     .write.mode("overwrite").parquet(os.path.join(data.out_dir, "user_factors")))
    (model.itemFactors.select(F.col("id").cast("long").alias("item_code"), F.col("features").alias("factors"))
     .join(icodes, "item_code").select("item_id", "factors")
     .write.mode("overwrite").parquet(os.path.join(data.out_dir, "item_factors")))


def train_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the inner-product model (ALS) on the training rows; predict the holdout."""
    data = prepare_explicit(spark, data_dir, run_folder(spark, "train_dot"))
    model = fit_als(data.train)
    _write_als_factors(model, data)
    return als_predict(model, data.test).select("user_id", "item_id", "rating", "prediction")


def _fit_dsgd(spark: SparkSession, data: ExplicitData, model: str, folder: str) -> dsgd.TrainedModel:
    if model == "biased":
        cfg = dsgd.TrainConfig(model="biased", lo=data.lo, hi=data.hi, lr=BIASED_LR, epochs=BIASED_EPOCHS, seed=SEED)
    else:
        cfg = dsgd.TrainConfig(model="neural", lo=data.lo, hi=data.hi, lr=NEURAL_LR, seed=SEED)
    return dsgd.train(spark, data.train, data.n_users, data.n_items, cfg, os.path.join(data.out_dir, folder),
                      test_rows=data.test)


def _write_trained(spark: SparkSession, fitted: dsgd.TrainedModel, data: ExplicitData, folder: str) -> None:
    """Factor tables keyed by the original ids, the dense weights and the loss history."""
    out = os.path.join(data.out_dir, folder)
    ucodes = spark.read.parquet(os.path.join(data.out_dir, "user_codes"))
    icodes = spark.read.parquet(os.path.join(data.out_dir, "item_codes"))
    (fitted.users.join(ucodes, F.col("code") == F.col("user_code"))
     .select("user_id", F.col("w").alias("factors"), F.col("b").alias("bias"))
     .write.mode("overwrite").parquet(os.path.join(out, "user_vectors")))
    (fitted.items.join(icodes, F.col("code") == F.col("item_code"))
     .select("item_id", F.col("w").alias("factors"), F.col("b").alias("bias"))
     .write.mode("overwrite").parquet(os.path.join(out, "item_vectors")))
    history_frame(spark, fitted.history).write.mode("overwrite").parquet(os.path.join(out, "loss_history"))
    if fitted.dense is not None:
        d = fitted.dense
        rows = [(u, "hidden", d.wh[u].tolist(), float(d.bh[u])) for u in range(d.wh.shape[0])]
        rows.append((d.wh.shape[0], "output", d.wo.tolist(), float(d.bo)))
        (spark.createDataFrame(rows, "unit_id long, layer string, weights array<double>, bias double")
         .write.mode("overwrite").parquet(os.path.join(out, "dense_weights")))


def history_frame(spark: SparkSession, history: list) -> DataFrame:
    rows = [(h["epoch"], h["loss"], h["val_loss"], h["train_mse"], h["val_mse"]) for h in history]
    return spark.createDataFrame(rows, "epoch int, loss double, val_loss double, train_mse double, val_mse double")


def train_biased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the biased model squashed to [lo, hi]; predict the holdout."""
    data = prepare_explicit(spark, data_dir, run_folder(spark, "train_biased"))
    fitted = _fit_dsgd(spark, data, "biased", "biased")
    _write_trained(spark, fitted, data, "biased")
    return dsgd.predict(fitted, data.test).select("user_id", "item_id", "rating", "prediction")


def _explicit_neural(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    data = prepare_explicit(spark, data_dir, out_dir or run_folder(spark, "explicit_rating_training"))
    fitted = _fit_dsgd(spark, data, "neural", "neural")
    _write_trained(spark, fitted, data, "neural")
    return data, fitted


def run_explicit_training(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The explicit job in a given run folder; called again on the same folder after a
    stop, it rebuilds the (deterministic) inputs and resumes after the last finished epoch."""
    data, fitted = _explicit_neural(spark, data_dir, out_dir)
    preds = dsgd.predict(fitted, data.test).select("user_id", "item_id", "rating", "prediction")
    path = os.path.join(data.out_dir, "holdout_predictions")
    preds.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def explicit_rating_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole explicit job: clean, encode, split, train the neural model, predict the holdout."""
    return run_explicit_training(spark, data_dir, run_folder(spark, "explicit_rating_training"))


def _warm_side(vectors: DataFrame, codes: DataFrame, id_col: str, code_col: str, side: str, n: int) -> DataFrame:
    """Saved factors and bias of every coded id; ids without any begin as seeded draws."""
    saved = vectors.select(id_col, F.col("factors").cast("array<double>").alias("saved"), "bias")
    new = init.he_normal_factors(codes.join(saved, id_col, "left_anti"), id_col, side, n, FACTORS).select(F.col("id").alias(id_col), "factors")
    return (codes.join(saved, id_col, "left").join(new, id_col, "left")
            .select(F.col(code_col).alias("code"), F.coalesce("saved", "factors").alias("w"), F.coalesce("bias", F.lit(0.0)).alias("b")))


def _add_unrated(spark: SparkSession, path: str, saved: DataFrame, id_col: str, out_path: str) -> None:
    """The refreshed factor table, with the saved rows of ids that have no ratings."""
    fresh = spark.read.parquet(path)
    rest = saved.join(fresh, id_col, "left_anti").select(id_col, F.col("factors").cast("array<double>").alias("factors"), "bias")
    fresh.unionByName(rest).write.mode("overwrite").parquet(out_path)


def run_refresh(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Continue training the saved neural model on all current ratings in a given run folder.

    Writes `user_vectors`, `movie_vectors`, `dense_weights` and `loss_history`
    under the folder's `refreshed` folder, and returns each holdout row with its
    scores under the saved and under the refreshed model. Called again on the
    same folder, it goes on after the last finished epoch.
    """
    saved = SavedModel(spark, data_dir)
    user_vectors, movie_vectors = read_table(spark, data_dir, "user_vectors"), read_table(spark, data_dir, "movie_vectors")
    data = prepare_explicit(spark, data_dir, out_dir)
    ucodes, icodes = (spark.read.parquet(os.path.join(out_dir, name)) for name in ("user_codes", "item_codes"))
    start = dsgd.Start(_warm_side(user_vectors, ucodes, "user_id", "user_code", "user", data.n_users),
                       _warm_side(movie_vectors, icodes, "item_id", "item_code", "item", data.n_items), saved.layers)
    cfg = dsgd.TrainConfig(model="neural", lo=data.lo, hi=data.hi, lr=NEURAL_LR, seed=SEED)
    fitted = dsgd.train(spark, data.train, data.n_users, data.n_items, cfg, os.path.join(out_dir, "neural"), test_rows=data.test, start=start)
    _write_trained(spark, fitted, data, "refreshed/rated")
    rated = os.path.join(out_dir, "refreshed", "rated")
    _add_unrated(spark, os.path.join(rated, "user_vectors"), user_vectors, "user_id", os.path.join(out_dir, "refreshed", "user_vectors"))
    _add_unrated(spark, os.path.join(rated, "item_vectors"), movie_vectors, "item_id", os.path.join(out_dir, "refreshed", "movie_vectors"))
    after = dsgd.predict(fitted, data.test).select("user_id", "item_id", "rating", F.col("prediction").alias("score_after"))
    scored = score_pairs(after, saved.users, saved.items, "neural", data.lo, data.hi, saved.layers)
    path = os.path.join(out_dir, "holdout_scores")
    scored.select("user_id", "item_id", "rating", F.col("score").alias("score_before"), "score_after").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refresh_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout scores before and after the saved neural model is trained on with all current ratings."""
    return run_refresh(spark, data_dir, run_folder(spark, "refresh_saved_model"))


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch training loss (dropout on) and holdout loss (dropout off) of the neural model."""
    _, fitted = _explicit_neural(spark, data_dir)
    return history_frame(spark, fitted.history)


def _side_by_side(spark: SparkSession, fit: Callable, cases: Iterable) -> list:
    """`fit` of every case, in order; a few run at once."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(inheritable_thread_target(spark)(fit), cases, chunksize=1)


def compare_model_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean baseline, dot (ALS), biased and neural models on one split: test n, RMSE, MAE."""
    data = prepare_explicit(spark, data_dir, run_folder(spark, "compare_model_variants"))
    mean = data.train.agg(F.avg("rating")).first()[0]
    test = data.test.select("user_id", "item_id", "user_code", "item_code", "rating", "y")

    def predicted(model: str) -> DataFrame:
        return als_predict(fit_als(data.train), test) if model == "dot" else dsgd.predict(_fit_dsgd(spark, data, model, model), test)

    fitted = ["neural", "biased", "dot"]
    scored = {"mean": test.withColumn("prediction", F.lit(float(mean)))} | dict(zip(fitted, _side_by_side(spark, predicted, fitted)))
    parts = []
    for name, df in scored.items():
        err = F.col("rating") - F.col("prediction")
        parts.append(df.filter(F.col("prediction").isNotNull() & ~F.isnan("prediction"))
                     .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
                          F.avg(F.abs(err)).alias("mae"))
                     .select(F.lit(name).alias("model"), "n", "rmse", "mae"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def choose_factor_count(spark: SparkSession, data_dir: str, counts: tuple[int, ...] = (10, 50, 100), folds: int = 3, epochs: int = 5) -> DataFrame:
    """Cross-validate the neural model with different numbers of factors; `chosen` marks the lowest error."""
    out = run_folder(spark, "choose_factor_count")
    data = prepare_explicit(spark, data_dir, out)
    rows = checkpointed(sampling.equal_folds(data.split.drop("split"), ["user_id", "item_id"], folds, SEED))

    def predict_fold(case: tuple[int, int]) -> DataFrame:
        k, fold = case
        cfg = dsgd.TrainConfig(model="neural", k=k, epochs=epochs, lo=data.lo, hi=data.hi, lr=NEURAL_LR, seed=SEED)
        fitted = dsgd.train(spark, rows.where(F.col("fold") != fold), data.n_users, data.n_items, cfg, os.path.join(out, f"factors={k}", f"fold={fold}"))
        return dsgd.predict(fitted, rows.where(F.col("fold") == fold)).select(F.lit(k).alias("n_factors"), "rating", "prediction")

    predicted = _side_by_side(spark, predict_fold, [(k, fold) for k in counts for fold in range(folds)])
    error = F.col("rating") - F.col("prediction")
    found = (reduce(DataFrame.union, predicted).groupBy("n_factors")
             .agg(F.count("prediction").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae")))
    found = checkpointed(found)
    best = found.orderBy("rmse", "n_factors").limit(1).select(F.col("n_factors").alias("best"))
    return found.join(F.broadcast(best)).select("n_factors", "n", "rmse", "mae", (F.col("n_factors") == F.col("best")).alias("chosen"))


def recommend_unseen_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS on all current ratings; each user's ten best-scoring unrated movies."""
    out = run_folder(spark, "recommend_unseen_trained")
    data = prepare_explicit(spark, data_dir, out)
    model = fit_als(data.split)
    _write_als_factors(model, data)
    users = spark.read.parquet(os.path.join(out, "user_factors")).select(
        "user_id", F.col("factors").cast("array<double>").alias("user_factors"), F.lit(0.0).alias("user_bias"))
    items = spark.read.parquet(os.path.join(out, "item_factors")).select(
        "item_id", F.col("factors").cast("array<double>").alias("item_factors"), F.lit(0.0).alias("item_bias"))
    seen = data.ratings.select("user_id", "item_id")
    recs = recommend_top_n(spark, users, items, seen, NumpyScorer("dot"), os.path.join(out, "candidates"),
                           n=10, decimals=None, k=model.rank)
    path = os.path.join(out, "recommendations")
    recs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- Implicit feedback model ------------------------------------------------

def _implicit_inputs(spark: SparkSession, data_dir: str, out: str):
    from flickfactor.plans import implicit as im
    examples = im.build_implicit_examples(spark, read_table(spark, data_dir, "video_comments"), out)
    split = im.split_examples(spark, examples, out)
    n_users = spark.read.parquet(os.path.join(out, "user_codes")).count()
    n_videos = spark.read.parquet(os.path.join(out, "video_codes")).count()
    rows = split.select("user_id", "video_id", "user_code", F.col("video_code").alias("item_code"), "label", "split",
                        F.col("label").cast("double").alias("y"))
    return rows, n_users, n_videos


def _implicit_config() -> dsgd.TrainConfig:
    return dsgd.TrainConfig(model="neural", lo=0.0, hi=1.0, lr=NEURAL_LR, seed=SEED)


def implicit_comment_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole implicit job: labelled examples, exact seeded split, neural model in [0, 1], holdout predictions."""
    out = run_folder(spark, "implicit_comment_training")
    rows, n_users, n_videos = _implicit_inputs(spark, data_dir, out)
    train_rows, test_rows = rows.filter("split = 'train'"), rows.filter("split = 'test'")
    fitted = dsgd.train(spark, train_rows, n_users, n_videos, _implicit_config(), os.path.join(out, "neural"),
                        test_rows=test_rows)
    history_frame(spark, fitted.history).write.mode("overwrite").parquet(os.path.join(out, "loss_history"))
    preds = dsgd.predict(fitted, test_rows).select("user_id", "video_id", "label", "prediction")
    path = os.path.join(out, "holdout_predictions")
    preds.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def recommend_videos_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the implicit model on all examples; each engaged user's ten best videos not yet commented on."""
    out = run_folder(spark, "recommend_videos_implicit")
    rows, n_users, n_videos = _implicit_inputs(spark, data_dir, out)
    fitted = dsgd.train(spark, rows, n_users, n_videos, _implicit_config(), os.path.join(out, "neural"))
    ucodes = spark.read.parquet(os.path.join(out, "user_codes"))
    vcodes = spark.read.parquet(os.path.join(out, "video_codes"))
    users = (fitted.users.join(ucodes, F.col("code") == F.col("user_code"))
             .select("user_id", F.col("w").alias("user_factors"), F.col("b").alias("user_bias")))
    items = (fitted.items.join(vcodes, F.col("code") == F.col("video_code"))
             .select(F.col("video_id").alias("item_id"), F.col("w").alias("item_factors"), F.col("b").alias("item_bias")))
    seen = rows.filter("label = 1").select("user_id", F.col("video_id").alias("item_id"))
    scorer = NumpyScorer("neural", 0.0, 1.0, fitted.dense.layers())
    recs = recommend_top_n(spark, users, items, seen, scorer, os.path.join(out, "candidates"), n=10, decimals=None,
                           item_col="video_id")
    path = os.path.join(out, "recommendations")
    recs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def implicit_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch training loss (dropout on) and holdout loss (dropout off) of the implicit model."""
    out = run_folder(spark, "implicit_loss_history")
    rows, n_users, n_videos = _implicit_inputs(spark, data_dir, out)
    fitted = dsgd.train(spark, rows.filter("split = 'train'"), n_users, n_videos, _implicit_config(),
                        os.path.join(out, "neural"), test_rows=rows.filter("split = 'test'"))
    return history_frame(spark, fitted.history)


# --- DuckDB statement of one full-batch Adam step, used as a test oracle ------

ADAM_STEP_DOT_SQL = """
WITH valid AS (
  SELECT user_id, item_id, rating, rated_ts FROM ratings
  WHERE item_id IS NOT NULL AND rated_ts > 0 AND NOT isnan(rating)
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
), r AS (
  SELECT user_id, item_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_ts DESC, rating DESC) AS rn
    FROM valid) WHERE rn = 1
), e AS (
  SELECT r.user_id, r.item_id, CAST(u.factors AS DOUBLE[]) AS uf, CAST(m.factors AS DOUBLE[]) AS qf,
         list_dot_product(CAST(u.factors AS DOUBLE[]), CAST(m.factors AS DOUBLE[])) - r.rating AS err
  FROM r JOIN user_vectors u USING (user_id) JOIN movie_vectors m USING (item_id)
), cnt AS (SELECT count(*) AS n FROM e),
dims AS (SELECT range + 1 AS j FROM range(50)),
gu AS (SELECT user_id AS id, j, sum(err * qf[j]) AS s FROM e, dims GROUP BY user_id, j),
gi AS (SELECT item_id AS id, j, sum(err * uf[j]) AS s FROM e, dims GROUP BY item_id, j),
w AS (
  SELECT 'user' AS side, user_id AS id, j, CAST(factors AS DOUBLE[])[j] AS w FROM user_vectors, dims
  UNION ALL
  SELECT 'item', item_id, j, CAST(factors AS DOUBLE[])[j] FROM movie_vectors, dims
), g AS (
  SELECT w.side, w.id, w.j, w.w,
         2.0 / cnt.n * coalesce(CASE WHEN w.side = 'user' THEN gu.s ELSE gi.s END, 0) + 2e-6 * w.w AS g
  FROM w CROSS JOIN cnt
  LEFT JOIN gu ON w.side = 'user' AND gu.id = w.id AND gu.j = w.j
  LEFT JOIN gi ON w.side = 'item' AND gi.id = w.id AND gi.j = w.j
)
SELECT side, id,
       list(w - 0.001 * sqrt(1 - 0.999) / (1 - 0.9) * (0.1 * g) / (sqrt(0.001 * g * g) + 1e-7) ORDER BY j) AS factors
FROM g GROUP BY side, id
"""
