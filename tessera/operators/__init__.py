"""DataFrame-in, DataFrame-out building blocks: rankings, joins, loaders with quarantine, and the
per-area operators (ratings, genres, chats, lines, mail, campaign, points, clustering, itemsets,
Naive Bayes, logistic regression, evaluation)."""
