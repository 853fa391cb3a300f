FROM completions
