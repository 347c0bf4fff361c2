"""Statistical inference and assumption checks for a multinomial logit."""
