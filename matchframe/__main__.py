from matchframe.cli import main

main()
