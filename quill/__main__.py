"""Command line: ``python -m quill <job> --data <folder> [--out <uri>]``.

``list`` prints the jobs.  A job that publishes files (numbering, feature
extraction, sparse vectors, exports) writes to ``--out``; any other job
writes its result table there as parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans import features, feed, matching, models, reviews, sketches, text

# Jobs that write their own files to an output location.
WRITERS = {
    "number-reviews": lambda s, d, o, a: (
        reviews.number_dump_files(s, a.dump, o) if a.dump else reviews.number_reviews(s, d, out=o)
    ),
    "extract-features": lambda s, d, o, a: features.extract_review_features(
        s, d, out=o, publish=a.publish, rejects=a.rejects
    ),
    "load-feature-table": lambda s, d, o, a: features.load_feature_table(
        s, d, feature_file=a.input, table=o
    ),
    "select-top-author-features": lambda s, d, o, a: features.select_top_author_features(s, d, table=o),
    "unload-selected-features": lambda s, d, o, a: features.unload_selected_features(s, d, out=o),
    "whole-corpus-tfidf": lambda s, d, o, a: text.whole_corpus_tfidf(s, d, out=o),
    "dense-tfidf-table": lambda s, d, o, a: text.dense_tfidf_table(s, d, out=o),
    "build-training-table": lambda s, d, o, a: features.build_training_table(s, d, out=o),
    "quarantine-feed-lines": lambda s, d, o, a: feed.quarantine_feed_lines(s, d, out=o),
    "upsert-reviews-from-feed": lambda s, d, o, a: feed.upsert_reviews_from_feed(
        s, d, table=o, stored_table=a.stored
    ),
    "review-version-history": lambda s, d, o, a: feed.review_version_history(
        s, d, table=o, stored_table=a.stored
    ),
    "refresh-corpus-tfidf": lambda s, d, o, a: feed.refresh_corpus_tfidf(
        s, d, table=o, stored_table=a.stored
    ),
    "learn-sentiment-words": lambda s, d, o, a: features.learn_sentiment_words(s, d, out=o),
    "train-band-author-model": lambda s, d, o, a: matching.train_band_author_model(s, d, path=o),
    "refresh-author-model": lambda s, d, o, a: models.refresh_author_model(s, d, location=o).show(),
    "train-author-model": lambda s, d, o, a: models.train_author_model(s, d, path=o),
    "evaluate-author-model": lambda s, d, o, a: models.evaluate_author_model(
        s, d, model_path=a.model, out=o
    ),
    "predict-unseen-reviews": lambda s, d, o, a: models.predict_unseen_reviews(
        s, d, model_path=a.model, out=o
    ),
    "monitor-author-model": lambda s, d, o, a: models.monitor_author_model(
        s, d, model_path=a.model
    ).write.parquet(o),
}

# Jobs whose result table is written as parquet to --out.
TABLES = {
    "validate-review-records": reviews.validate_review_records,
    "dedupe-review-records": reviews.dedupe_review_records,
    "author-counts": reviews.author_counts,
    "top-authors": reviews.top_authors,
    "top-author-helpfulness": reviews.top_author_helpfulness,
    "tfidf-ratio": text.tfidf_ratio,
    "placeholder-counts": text.placeholder_counts,
    "tfidf-smooth": features.tfidf_smooth,
    "author-term-profile": features.author_term_profile,
    "author-sentiment-profile": features.author_sentiment_profile,
    "stars-sentiment-summary": features.stars_sentiment_summary,
    "parse-feed-lines": feed.parse_feed_lines,
    "refresh-top-authors": feed.refresh_top_authors,
    "approx-author-counts": sketches.approx_author_counts,
    "approx-distinct-authors": sketches.approx_distinct_authors,
    "approx-document-frequencies": sketches.approx_document_frequencies,
    "compare-feature-sets": models.compare_feature_sets,
    "feature-gain-interval": models.feature_gain_interval,
    "tune-author-model": models.tune_author_model,
    "corpus-phrases": text.corpus_phrases,
    "match-texts-to-all-reviewers": matching.match_texts_to_all_reviewers,
    "evaluate-reviewer-matching": matching.evaluate_reviewer_matching,
    "link-same-writer-accounts": matching.link_same_writer_accounts,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quill")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--data", help="folder holding the input tables")
    parser.add_argument("--out", help="output location, which must not exist yet; for refresh-author-model, where the models are")
    parser.add_argument("--publish", help="extra location receiving the feature file")
    parser.add_argument("--rejects", help="location for reviews without a feature row")
    parser.add_argument("--input", help="input file for load-feature-table")
    parser.add_argument("--model", help="saved model folder")
    parser.add_argument("--stored", help="table of the merge before, for upsert-reviews-from-feed, review-version-history and refresh-corpus-tfidf")
    parser.add_argument("--dump", help="raw JSON-lines dump files (path or glob) for number-reviews")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(list(WRITERS) + list(TABLES))))
        return 0
    if args.out is None or (args.data is None and args.dump is None):
        parser.error("--out and --data (or --dump) are required")
    spark = SparkSession.builder.appName(f"quill-{args.job}").getOrCreate()
    if args.job in WRITERS:
        WRITERS[args.job](spark, args.data, args.out, args)
    elif args.job in TABLES:
        TABLES[args.job](spark, args.data).write.parquet(args.out)
    else:
        parser.error(f"unknown job {args.job!r}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
