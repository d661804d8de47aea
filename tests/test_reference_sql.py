"""Every job with reference SQL returns the rows the SQL states, on the
smallest scale and on the table copy with nulls and repeated rows."""
import os

import pytest

from gambit.plans import feed, figures, game_context, games, moves, position_analysis, profiling, rule_scores
from gambit.streaming import engine_activity, latest_eval
from tests.conftest import data_dir, duck
from tests.rows import assert_same_rows, duck_rows, spark_rows

CASES = [
    (profiling.position_row_count, profiling.ROW_COUNT_SQL),
    (profiling.position_summary, profiling.POSITION_SUMMARY_SQL),
    (profiling.position_null_counts, profiling.POSITION_NULL_COUNTS_SQL),
    (profiling.feature_correlations, profiling.FEATURE_CORRELATIONS_SQL),
    (profiling.result_label_audit, profiling.RESULT_LABEL_AUDIT_SQL),
    (profiling.result_counts, profiling.RESULT_COUNTS_SQL),
    (profiling.positions_as_double, profiling.POSITIONS_AS_DOUBLE_SQL),
    (profiling.positions_labelled, profiling.POSITIONS_LABELLED_SQL),
    (profiling.positions_filled, profiling.POSITIONS_FILLED_SQL),
    (profiling.position_feature_lists, profiling.POSITION_FEATURE_LISTS_SQL),
    (profiling.clean_positions, profiling.CLEAN_POSITIONS_SQL),
    (profiling.split_by_position, profiling.SPLIT_BY_POSITION_SQL),
    (profiling.split_by_game, profiling.SPLIT_BY_GAME_SQL),
    (profiling.profile_positions, profiling.PROFILE_POSITIONS_SQL),
    (figures.feature_histograms, figures.FEATURE_HISTOGRAMS_SQL),
    (figures.feature_densities, figures.FEATURE_DENSITIES_SQL),
    (figures.violins_by_result, figures.VIOLINS_BY_RESULT_SQL),
    (figures.ply_eval_scatter, figures.PLY_EVAL_SCATTER_SQL),
    (figures.feature_pair_grid, figures.FEATURE_PAIR_GRID_SQL),
    (figures.box_stats_by_result, figures.BOX_STATS_BY_RESULT_SQL),
    (figures.box_outliers_by_result, figures.BOX_OUTLIERS_BY_RESULT_SQL),
    (figures.figure_count_table, figures.FIGURE_COUNT_TABLE_SQL),
    (games.player_records, games.PLAYER_RECORDS_SQL),
    (games.head_to_head, games.HEAD_TO_HEAD_SQL),
    (games.opening_stats, games.OPENING_STATS_SQL),
    (games.rating_gap_calibration, games.RATING_GAP_CALIBRATION_SQL),
    (games.tournament_standings, games.TOURNAMENT_STANDINGS_SQL),
    (games.tournament_summary, games.TOURNAMENT_SUMMARY_SQL),
    (games.monthly_activity_rollup, games.MONTHLY_ACTIVITY_ROLLUP_SQL),
    (games.country_top_players, games.COUNTRY_TOP_PLAYERS_SQL),
    (games.duplicate_handles, games.DUPLICATE_HANDLES_SQL),
    (games.game_length_by_termination, games.GAME_LENGTH_BY_TERMINATION_SQL),
    (games.tournament_performance, games.TOURNAMENT_PERFORMANCE_SQL),
    (games.player_retention_cohorts, games.PLAYER_RETENTION_COHORTS_SQL),
    (games.player_sessions, games.PLAYER_SESSIONS_SQL),
    (games.win_streaks, games.WIN_STREAKS_SQL),
    (games.rolling_player_form, games.ROLLING_PLAYER_FORM_SQL),
    (games.speed_class_summary, games.SPEED_CLASS_SUMMARY_SQL),
    (games.opening_rating_cube, games.OPENING_RATING_CUBE_SQL),
    (moves.parse_game_moves, moves.PARSE_GAME_MOVES_SQL),
    (moves.move_token_counts, moves.MOVE_TOKEN_COUNTS_SQL),
    (moves.moves_length_check, moves.MOVES_LENGTH_CHECK_SQL),
    (position_analysis.eval_outcome_curve, position_analysis.EVAL_OUTCOME_CURVE_SQL),
    (position_analysis.eval_parse_audit, position_analysis.EVAL_PARSE_AUDIT_SQL),
    (position_analysis.mate_positions, position_analysis.MATE_POSITIONS_SQL),
    (position_analysis.eval_by_ply_curve, position_analysis.EVAL_BY_PLY_CURVE_SQL),
    (position_analysis.castling_outcomes, position_analysis.CASTLING_OUTCOMES_SQL),
    (position_analysis.game_length_consistency, position_analysis.GAME_LENGTH_CONSISTENCY_SQL),
    (position_analysis.opening_eval_profile, position_analysis.OPENING_EVAL_PROFILE_SQL),
    (feed.engine_agreement, feed.ENGINE_AGREEMENT_SQL),
    (position_analysis.eval_swings, position_analysis.EVAL_SWINGS_SQL),
    (position_analysis.late_analysis, position_analysis.LATE_ANALYSIS_SQL),
    (position_analysis.duplicate_positions, position_analysis.DUPLICATE_POSITIONS_SQL),
    (position_analysis.game_eval_summary, position_analysis.GAME_EVAL_SUMMARY_SQL),
    (position_analysis.positions_per_tournament, position_analysis.POSITIONS_PER_TOURNAMENT_SQL),
    (position_analysis.fen_material, position_analysis.FEN_MATERIAL_SQL),
    (position_analysis.frequent_fens, position_analysis.FREQUENT_FENS_SQL),
    (position_analysis.label_drift_by_month, position_analysis.LABEL_DRIFT_BY_MONTH_SQL),
    (rule_scores.rule_accuracy, rule_scores.RULE_ACCURACY_SQL),
    (rule_scores.rule_weighted_precision, rule_scores.RULE_WEIGHTED_PRECISION_SQL),
    (rule_scores.rule_weighted_recall, rule_scores.RULE_WEIGHTED_RECALL_SQL),
    (rule_scores.rule_weighted_f1, rule_scores.RULE_WEIGHTED_F1_SQL),
    (rule_scores.rule_model_comparison, rule_scores.RULE_MODEL_COMPARISON_SQL),
    (rule_scores.rule_confusion_matrix, rule_scores.RULE_CONFUSION_MATRIX_SQL),
    (feed.merge_eval_updates, feed.MERGE_EVAL_UPDATES_SQL),
    (latest_eval.stream_latest_evals, feed.LATEST_EVALS_SQL),
    (feed.eval_revision_drift, feed.EVAL_REVISION_DRIFT_SQL),
    (feed.pv_first_move_stats, feed.PV_FIRST_MOVE_STATS_SQL),
    (feed.resent_messages, feed.RESENT_MESSAGES_SQL),
    (feed.referential_audit, feed.REFERENTIAL_AUDIT_SQL),
    (profiling.profile_after_filling, profiling.PROFILE_AFTER_FILLING_SQL),
    (profiling.text_column_summary, profiling.TEXT_COLUMN_SUMMARY_SQL),
    (profiling.feature_columns, profiling.FEATURE_COLUMNS_SQL),
    (profiling.save_profile_csv, profiling.POSITION_NULL_COUNTS_SQL),
    (game_context.enriched_positions, game_context.ENRICHED_POSITIONS_SQL),
    (game_context.engine_move_match, game_context.ENGINE_MOVE_MATCH_SQL),
    (game_context.player_move_quality, game_context.PLAYER_MOVE_QUALITY_SQL),
    (game_context.turning_points, game_context.TURNING_POINTS_SQL),
    (game_context.position_book, game_context.POSITION_BOOK_SQL),
    (game_context.player_profiles, game_context.PLAYER_PROFILES_SQL),
    (game_context.opening_explorer, game_context.OPENING_EXPLORER_SQL),
    (engine_activity.stream_engine_activity, engine_activity.ENGINE_ACTIVITY_SQL),
]

INGEST_CASES = ["ingest", "stream", "audit"]


def _dirs():
    out = ["sf0.001"]
    if os.path.isdir(os.path.join(data_dir(), "odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("where", _dirs())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, where, job, sql):
    tables_dir = os.path.normpath(os.path.join(data_dir(), where))
    df = job(spark, tables_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck(tables_dir), sql, df.columns))


@pytest.mark.parametrize("where", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql,block", [
    (games.player_sessions, games.PLAYER_SESSIONS_SQL, 3),
    (games.win_streaks, games.WIN_STREAKS_SQL, 2),
    (games.rolling_player_form, games.ROLLING_PLAYER_FORM_SQL, 10),
], ids=["sessions", "streaks", "form"])
def test_blocked_player_sequences_match_windows(spark, where, job, sql, block):
    """Small blocks cut every player's history many times; the result must
    equal the plain per-player window."""
    tables_dir = os.path.join(data_dir(), where)
    df = job(spark, tables_dir, block=block)
    assert_same_rows(spark_rows(df), duck_rows(duck(tables_dir), sql, df.columns))
