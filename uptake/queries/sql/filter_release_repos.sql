SELECT * FROM countme WHERE regexp_full_match(repo_tag, 'epel-[0-9]+')
