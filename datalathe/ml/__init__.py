"""Model fitting and statistics on Spark: splits, scaling, entropy and split
search, bootstrap bags and votes, linear models and summaries, trees and
forests, support vector machines, PCA and tuning. Training and scoring run
as Spark jobs; only coefficients, metrics and model objects reach the
driver."""
