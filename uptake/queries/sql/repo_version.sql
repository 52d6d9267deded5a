SELECT *, substr(repo_tag, 6) AS version FROM filter_release_repos
