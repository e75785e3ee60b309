"""Schema-independent DataFrame operators.

profile   profiling: shape, missingness, describe, shape statistics, outliers,
          domains, box plots, histograms, Q-Q tables, class balance, word counts
clean     cleaning and imputation
relational projections, filters, joins, deduplication, top-k, samples, unions
ranking   global positions without single-task windows
rates     rate tables from stored web pages and keyed probabilistic imputation
features  encodings, min-max scaling, pairwise features, vector assembly
split     keyed random and stratified splits, folds
models    classifier training (logistic, forest, linear and RBF SVM)
evaluate  accuracy, binary metrics, ROC AUC, cross-validation, selection,
          champion gate, noise robustness
"""
