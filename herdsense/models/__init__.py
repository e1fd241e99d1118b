"""Behaviour classifiers: exact kNN, linear models, tree ensembles, kernel SVM, LSTMs."""
